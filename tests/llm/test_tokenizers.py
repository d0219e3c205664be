"""Tests for token counting and byte-level BPE against the reference tokenizer libraries."""

import random
import sys

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from terrace.errors import TerraceError
from terrace.llm import jobs
from terrace.llm.byte_bpe import ByteBpe, Codec
from terrace.llm.kernels.arrays import to_binary_array, flatten_bytes, prefix_scan
from terrace.llm.kernels.merges import ID_LIST_TYPE, PairMerger, PieceCache, merge_pairs
from terrace.llm.kernels.pretokenizer import Pretokenizer
from terrace.llm.token_counts import TokenCounter, count_tokens
from terrace.llm.vocabulary import read_merges, read_ranks, get_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    RANKS_FILE,
    SPLIT_PATTERN,
    hash_text,
    make_documents_df,
    library_encoding,
    get_reference_token_ids,
    generate_words,
    read_document_texts,
)
from tests.support import to_multiset, make_df

BYTE_BPE_FILE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"'stmdrvleSa  \n\t1!é日\xa0\x85",
    *"'re 'll the tion ---- <|endoftext|> <|end oftext|>".split(),
]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join),
    min_size=1,
    max_size=6,
)
LONG_ROW = (9, " ".join(generate_words(2000, 1) * 100))

hypothesis_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def pretokenizer():
    return Pretokenizer()


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(*read_merges(get_tokenizer_path(BYTE_BPE_FILE)))


@pytest.fixture(scope="module")
def codec():
    return Codec(read_ranks(get_tokenizer_path(RANKS_FILE)))


def assert_matches_reference_tokenizers(counter, codec, texts):
    array = pa.array(texts, pa.string())
    assert counter.count(array)["n_tokens"].tolist() == [
        len(get_reference_token_ids(BYTE_BPE_FILE, text)) for text in texts
    ]
    ids = codec.encode(array)
    assert ids.to_pylist() == [
        library_encoding().encode_ordinary(text) for text in texts
    ]
    assert codec.decode(ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 8, 13])
def test_prefix_scan_preserves_order(size):
    letters = np.array(list("abcdefghijklm"[:size]), object)
    assert prefix_scan(letters, np.add).tolist() == [
        "abcdefghijklm"[: end + 1] for end in range(size)
    ]


@hypothesis_settings
@given(texts=EDGE_CASE_TEXT_LISTS)
def test_pretokenizer_matches_split_regex(pretokenizer, texts):
    data, offsets = flatten_bytes(pa.array(texts))
    pieces = to_binary_array(data, np.flatnonzero(pretokenizer.split(data, offsets)[0]))
    assert pieces.to_pylist() == [
        piece.encode() for text in texts for piece in regex.findall(SPLIT_PATTERN, text)
    ]


@hypothesis_settings
@given(texts=EDGE_CASE_TEXT_LISTS | st.lists(st.text(), min_size=1, max_size=4))
def test_tokenization_matches_reference_on_arbitrary_text(counter, codec, texts):
    assert_matches_reference_tokenizers(counter, codec, texts)


def test_code_point_classes_match_reference_tokenizer(codec):
    # A contraction forms a single piece only after a letter, a digit or whitespace.
    assigned_code_points = (
        cp
        for cp in range(sys.maxunicode + 1)
        if regex.match(r"[^\p{Cn}\p{Cs}\p{Co}]", chr(cp))
    )
    text = "".join(f"{chr(cp)}'s" for cp in assigned_code_points)
    assert codec.encode(pa.array([text])).to_pylist() == [
        library_encoding().encode_ordinary(text)
    ]


def test_tokenizes_pieces_spanning_multiple_chunks(counter, codec):
    long_word = "".join(random.Random(1).choices("etaoinsh", k=20_000))
    assert_matches_reference_tokenizers(
        counter,
        codec,
        [long_word, "xy" + "a" * 9001, "(" + "-" * 5000, " " * 3000 + "x"],
    )


def test_batched_merges_match_per_piece_merges():
    rng = random.Random(1)
    ranks = read_ranks(get_tokenizer_path(RANKS_FILE))
    alphabets = [b"a", b"ab", b"-=", b" etaoinsh", "é日".encode(), bytes(range(256))]
    pieces = [
        bytes(rng.choices(rng.choice(alphabets), k=rng.randint(1, 40)))
        for _ in range(5000)
    ]
    merger = PairMerger(ranks)
    for batch in (pieces, pieces[:1], []):
        expected = [
            [ranks[token] for token in merge_pairs(piece, ranks)] for piece in batch
        ]
        assert merger.ids(pa.array(batch, pa.large_binary())).to_pylist() == expected


def test_results_are_unchanged_when_tables_and_caches_reach_capacity(
    counter, codec, monkeypatch
):
    monkeypatch.setattr("terrace.llm.kernels.transducer._MOST_STRINGS", 20)
    cache = PieceCache(
        lambda pieces: pa.array(map(list, pieces.to_pylist()), ID_LIST_TYPE),
        most_bytes=300,
    )
    for seed in (1, 2, 1):
        assert_matches_reference_tokenizers(
            counter, codec, [" ".join(generate_words(200, seed))]
        )
        pieces = [word.encode() for word in generate_words(50, seed) * 2]
        assert cache.ids(pa.array(pieces, pa.large_binary())).to_pylist() == [
            list(piece) for piece in pieces
        ]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, LONG_ROW]
    expected = (
        (
            doc_id,
            len((text or "").encode()),
            len(get_reference_token_ids(BYTE_BPE_FILE, text)),
        )
        for doc_id, text in rows
    )
    assert to_multiset(
        count_tokens(make_documents_df(spark, rows), get_tokenizer_path(BYTE_BPE_FILE))
    ) == to_multiset(expected)
    assert (
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path(BYTE_BPE_FILE)
        ).collect()
        == []
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(x'61ff62' AS STRING) AS text")
    (row,) = count_tokens(invalid_utf8_df, get_tokenizer_path(BYTE_BPE_FILE)).collect()
    assert (row.n_bytes, row.n_tokens) == (
        5,
        len(get_reference_token_ids(BYTE_BPE_FILE, "a\N{REPLACEMENT CHARACTER}b")),
    )


def test_count_tokens_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(TerraceError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), get_tokenizer_path("word_bpe_49k.json")
        )


def test_edge_case_rows_round_trip_with_correct_offsets(spark):
    rows = [*EDGE_CASE_ROWS, LONG_ROW]
    tokenizer = ByteBpe(spark, get_tokenizer_path(RANKS_FILE))
    encoded_df = tokenizer.encode(make_documents_df(spark, rows))
    for row in encoded_df.collect():
        token_lengths = [
            len(token) for token in library_encoding().decode_tokens_bytes(row.ids)
        ]
        assert row.offsets == np.cumsum([0, *token_lengths])[:-1].tolist()
    assert to_multiset(tokenizer.decode(encoded_df)) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )
    assert tokenizer.round_trip(make_documents_df(spark, [])).collect() == []


def test_null_and_unknown_ids_are_decoded_as_replacement_characters(spark):
    (letter_id,) = library_encoding().encode_ordinary("a")
    ids_df = make_df(
        spark,
        [(1, None), (2, [letter_id, -1, None, 10**6])],
        "doc_id int, ids array<int>",
    )
    decoded_df = ByteBpe(spark, get_tokenizer_path(RANKS_FILE)).decode(ids_df)
    assert dict(decoded_df.collect()) == {
        1: b"",
        2: ("a" + 3 * "\N{REPLACEMENT CHARACTER}").encode(),
    }


def test_token_count_job_matches_reference_tokenizer(spark, data_dir):
    reference_counts = (
        (doc_id, text or "", len(get_reference_token_ids(BYTE_BPE_FILE, text)))
        for doc_id, text in read_document_texts(data_dir)
    )
    expected = (
        (doc_id, len(text.encode()), count, count > 1024)
        for doc_id, text, count in reference_counts
    )
    assert to_multiset(jobs.token_counts(spark, data_dir)) == to_multiset(expected)


def test_round_trip_job_matches_reference_tokenizer(spark, data_dir):
    def compute_digests(text):
        ids = library_encoding().encode_ordinary(text)
        return len(ids), hash_text(",".join(map(str, ids))), hash_text(text)

    expected = (
        (doc_id, *compute_digests(text or ""))
        for doc_id, text in read_document_texts(data_dir)
    )
    assert to_multiset(jobs.bpe_round_trip(spark, data_dir)) == to_multiset(expected)
