"""Tokenize Arrow arrays with a ``tokenizer.json``, using the Hugging Face ``tokenizers`` library.

If a tokenizer splits on whitespace and discards it, a text's token ids are the concatenated ids of
its words. Each worker can then encode words in batches and cache them, so each is encoded only once.
"""

from __future__ import annotations

import os
import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from terrace.llm.kernels.arrays import flatten_bytes, flatten_lists, to_list_array
from terrace.llm.kernels.merges import ID_LIST_TYPE, PieceCache
from terrace.llm.kernels.words import WordSpans
from terrace.llm.vocabulary import bytes_to_unicode

_WORDS_PER_CALL = 256
_SEPARATOR = "~ "
_SPACE = ord(" ")

# Latin-1 letters and clause-ending punctuation.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
_SIMPLE_WORD_PATTERN = f"^[{_LETTERS}]+[{_PUNCTUATION}]* $"


def ignores_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether a sample with every kind of ASCII whitespace encodes to the concatenated ids of its words."""
    text = " One, two\tthree\r\n\v4  5\f"
    text_ids, *ids_per_word = _ids(tokenizer, [text, *text.split()]).to_pylist()
    return text_ids == list(chain(*ids_per_word))


class TextEncoder:
    """Encodes whole texts or, if ``by_word`` is set, individual words with caching."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._cache = PieceCache(self._encode_words) if by_word else None
        self._bare = SimpleWordEncoder.of(self._tokenizer) if by_word else None
        self._separator_ids = _ids(self._tokenizer, [_SEPARATOR]).flatten().to_numpy()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if self._cache is None:
            ids, offsets = flatten_lists(_ids(self._tokenizer, texts.to_pylist()))
            return ids.to_numpy(), offsets
        words = WordSpans(texts)
        ids, offsets = flatten_lists(self._cache.ids(words.spaced()))
        return ids.to_numpy(), offsets[words.offsets]

    def _encode_words(self, spaced_words: pa.Array) -> pa.Array:
        words = spaced_words.cast(pa.large_string())
        is_simple = np.zeros(len(spaced_words), bool)
        encoded = []
        if self._bare:
            is_simple = np.asarray(
                pc.match_substring_regex(words, _SIMPLE_WORD_PATTERN)
            )
            encoded.append(self._bare.encode(words.filter(is_simple)))
        fallback_words = words.filter(~is_simple).to_pylist()
        for start in range(0, len(fallback_words), _WORDS_PER_CALL):
            encoded.append(
                self._encode_together(fallback_words[start : start + _WORDS_PER_CALL])
            )
        indices = (
            np.where(
                is_simple, np.cumsum(is_simple), is_simple.sum() + np.cumsum(~is_simple)
            )
            - 1
        )
        return pa.chunked_array(encoded, ID_LIST_TYPE).combine_chunks().take(indices)

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode words as one joined string, which is twice as fast, and split the ids on the separator token.

        Falls back to per-word encoding if the separator isn't a single token or a word contains that token.
        """
        ids = (
            _ids(self._tokenizer, [_SEPARATOR.join([*words, ""])]).flatten().to_numpy()
        )
        boundaries = np.flatnonzero(np.isin(ids, self._separator_ids))
        if len(boundaries) != len(words):
            return _ids(self._tokenizer, words)
        return to_list_array(
            np.delete(ids, boundaries),
            np.append(0, boundaries - np.arange(len(boundaries))),
        )


class SimpleWordEncoder:
    """Fast path that bypasses a tokenizer's normalizer and pre-tokenizer, which are slower than its model.

    Handles *simple* words: Latin-1 letters with optional trailing punctuation. For these, preprocessing
    only lowercases, splits off punctuation and maps bytes to Unicode, all of which can be vectorized.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = Tokenizer(tokenizer.model)
        self._model.pre_tokenizer = WhitespaceSplit()
        vocabulary = tokenizer.get_vocab()
        suffix = tokenizer.model.end_of_word_suffix
        self._ends_piece = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_piece[list(vocabulary.values())] = [
            token.endswith(suffix) for token in vocabulary
        ]
        self._is_mark = np.isin(np.arange(256), list(_PUNCTUATION.encode()))
        self._spelling = np.array(list(map(ord, bytes_to_unicode())), "<u2")
        self._spelling[_SPACE] = _SPACE

    @classmethod
    def of(cls, tokenizer: Tokenizer) -> SimpleWordEncoder | None:
        """Return an encoder, or None if the tokenizer lacks end-of-word tokens or encodes simple words differently."""
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        if not suffix or any(
            tokenizer.token_to_id(char + suffix) is None for char in bytes_to_unicode()
        ):
            return None
        if any(
            set(token.content) <= set(_LETTERS + _PUNCTUATION)
            for token in tokenizer.get_added_tokens_decoder().values()
        ):
            return None
        samples = [
            f"{letter}a{letter}{ending} "
            for letter in _LETTERS
            for ending in ("", *_PUNCTUATION, _PUNCTUATION)
        ]
        encoder = cls(tokenizer)
        return (
            encoder
            if encoder.encode(pa.array(samples)) == _ids(tokenizer, samples)
            else None
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each simple word. Each input word must have a trailing space."""
        data, offsets = flatten_bytes(pc.utf8_lower(words))
        is_punct = self._is_mark[data]
        punct_starts = np.flatnonzero(is_punct[1:] & ~is_punct[:-1]) + 1
        text = (
            self._spelling[np.insert(data, punct_starts, _SPACE)]
            .tobytes()
            .decode("utf-16-le")
        )
        n_inserted = np.searchsorted(punct_starts, offsets)
        chunk_offsets = [*(offsets + n_inserted)[:-1:_WORDS_PER_CALL], len(text)]
        ids = _ids(
            self._model, [text[start:end] for start, end in pairwise(chunk_offsets)]
        ).flatten()
        piece_offsets = np.append(
            0, np.flatnonzero(self._ends_piece[ids.to_numpy()]) + 1
        )
        return to_list_array(ids, piece_offsets[np.arange(len(offsets)) + n_inserted])


def _ids(tokenizer: Tokenizer, texts: list[str]) -> pa.Array:
    # An Encoding holds far more than its ids, so encode lazily and release each one to limit memory use.
    encodings = (
        tokenizer.encode_batch_fast([text], add_special_tokens=False) for text in texts
    )
    return pa.array([encoding.ids for (encoding,) in encodings], ID_LIST_TYPE)
