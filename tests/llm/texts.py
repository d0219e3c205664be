"""Synthetic test documents and reference implementations for several operators."""

from __future__ import annotations

import random
import re
from functools import cache
from hashlib import sha256

import pyarrow.parquet as pq
import tiktoken
from tokenizers import Tokenizer

from terrace.llm.vocabulary import read_ranks, get_tokenizer_path
from tests.support import make_df

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "identity",
    "digest",
    "count",
    "words",
    "kept",
    "failed_bits",
    "place",
    "cut",
    "ids",
    "part",
)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (None, "a text without an id"),
    (None, None),
    (4, "one id, one text"),
    (4, "one id, one text"),
    (4, "one id, another text"),
    (
        -5,
        "Größe \N{NO-BREAK SPACE}ÉÈ İ 日本語 \N{GRINNING FACE} e\N{COMBINING ACUTE ACCENT} \x00\x1c\x85 Ⅷ ٣",
    ),
    (2**62, "we're 'r 'll it's<|endoftext|> 'S\n's  \n\n x  "),
]


def make_documents_df(spark, rows):
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns that collide with internal names."""
    return make_df(spark, rows, "doc_id long, text string").selectExpr(
        "*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS)
    )


def generate_words(n_words, seed):
    """Generate random words. Different seeds produce almost no overlap."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 9)))
        for _ in range(n_words)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def hash_text(text):
    return sha256(text.encode()).hexdigest()


def read_document_texts(data_dir):
    """Return ``(doc_id, text)`` pairs for the documents in a data directory."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(get_tokenizer_path(name))


def get_reference_token_ids(name, text):
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def library_encoding():
    ranks = read_ranks(get_tokenizer_path(RANKS_FILE))
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
