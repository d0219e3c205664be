"""Tests for word-by-word encoding against the reference tokenizer's full-text encoding."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from terrace.llm.text_encoder import SimpleWordEncoder, TextEncoder
from tests.llm.texts import library_tokenizer, generate_words

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
FRAGMENTS = [
    *"aZßÿÀÞàí×İΣJ.,;:!?'~7   \n\xa0̌́",
    *"the 's 'LL </w> <|endoftext|> <|ENDOFTEXT|>".split(),
]
TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(library_tokenizer(WORD_TOKENIZER_FILE).to_str(), by_word=True)


def assert_matches_full_text_encoding(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(texts=TEXT_LISTS)
def test_by_word_encoding_matches_full_text_encoding(encoder, texts):
    assert_matches_full_text_encoding(
        encoder, library_tokenizer(WORD_TOKENIZER_FILE), texts
    )


def test_preserves_order_of_simple_and_complex_words_across_calls(encoder):
    assert SimpleWordEncoder.of(library_tokenizer(WORD_TOKENIZER_FILE))
    suffixes = ("", ".", "?!", "-x", "", "9")
    text = " ".join(
        word.title() + suffixes[n % len(suffixes)]
        for n, word in enumerate(generate_words(3000, 1))
    )
    assert_matches_full_text_encoding(
        encoder, library_tokenizer(WORD_TOKENIZER_FILE), [text, "", "a" * 3000 + "..."]
    )


@pytest.mark.parametrize("change", ["keeps case", "strips accents", "adds a word"])
def test_simple_word_encoder_is_disabled_for_incompatible_tokenizers(change):
    tokenizer = Tokenizer.from_str(library_tokenizer(WORD_TOKENIZER_FILE).to_str())
    if change == "adds a word":
        tokenizer.add_tokens(["zebrafinch"])
    else:
        tokenizer.normalizer = (
            normalizers.NFC()
            if change == "keeps case"
            else normalizers.BertNormalizer()
        )
    assert SimpleWordEncoder.of(tokenizer) is None
    assert_matches_full_text_encoding(
        TextEncoder(tokenizer.to_str(), by_word=True),
        tokenizer,
        ["Élan, two zebrafinches."],
    )
