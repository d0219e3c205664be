"""Tests for the binary token store's file layout and perfect hash key lookups."""

from zlib import crc32

import numpy as np
import pytest

from terrace.errors import TerraceError
from terrace.llm import jobs
from terrace.llm.kernels.perfect_hash import PerfectHash
from terrace.llm.token_store import TokenStore, write_token_store
from terrace.llm.vocabulary import get_tokenizer_path
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_reference_token_ids,
    generate_words,
    read_document_texts,
)
from tests.support import to_multiset, make_df

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_50k.json"


def sort_in_storage_order(rows):
    return sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode())
    )


@pytest.mark.parametrize("size", [0, 1, 2, 50_000])
def test_perfect_hash_is_collision_free_minimal_and_compact(size):
    keys = np.random.default_rng(size).permutation(size) * 7 - 100
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.numbers(keys)) == list(range(size))
    assert perfect_hash.bits.cells.nbytes <= size + 16
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([3, 3]))


@pytest.mark.parametrize(
    ("name", "by_word", "end_id", "id_type"),
    [(WORD_BPE_FILE, True, 1, "<u2"), (BYTE_BPE_FILE, False, 70_000, "<u4")],
)
def test_edge_case_rows_are_stored_in_order_and_fetched_by_key(
    spark, many_blocks, tmp_path, name, by_word, end_id, id_type
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, " ".join(generate_words(5, doc_id)))
            for doc_id in range(60, 10, -1)
        ),
    ]
    rows += [
        (9, " ".join(generate_words(500, 1) * 100)),
        (8, "ΟΔΟΣ \N{COMBINING ACUTE ACCENT}a <|startoftext|>x"),
    ]
    rows += [(7, "about~ ~5 ~ ~~")]
    path = str(tmp_path / "store")
    write_token_store(
        make_documents_df(spark, rows),
        path,
        get_tokenizer_path(name),
        end_id,
        by_word,
        keys_per_part=8,
    )

    expected = [
        (doc_id, [*get_reference_token_ids(name, text), end_id])
        for doc_id, text in sort_in_storage_order(rows)
    ]
    shards = sorted((tmp_path / "store" / "shards").iterdir())
    assert len(shards) > 3
    assert np.concatenate(
        [np.fromfile(shard, id_type) for shard in shards]
    ).tolist() == sum((ids for _, ids in expected), [])

    store = TokenStore.open(path)
    fetched = store.fetch(store.keys(spark)).orderBy("start").collect()
    assert [(row.doc_id, row.ids) for row in fetched] == expected
    assert [row.start for row in fetched] == np.cumsum(
        [0, *(row.n_tokens for row in fetched)]
    )[:-1].tolist()
    assert all(
        store.get(row.doc_id, row["copy"]).tolist() == row.ids for row in fetched
    )

    assert (
        all(store.get(missing_id) is None for missing_id in range(100, 300))
        and store.get(4, copy=3) is None
    )
    lookup_keys_df = make_df(
        spark, [(doc_id,) for doc_id in (11, 11, 13, *range(100, 200))], "doc_id int"
    )
    assert to_multiset(store.fetch(lookup_keys_df), "doc_id") == to_multiset(
        [(11,), (11,), (13,)]
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    args = (
        make_documents_df(spark, []),
        str(tmp_path / "store"),
        get_tokenizer_path(WORD_BPE_FILE),
        1,
    )
    store = write_token_store(*args)
    assert store.get(1) is None and store.fetch(store.keys(spark)).collect() == []
    with pytest.raises(TerraceError, match="exists"):
        write_token_store(*args)


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(TerraceError, match="white space"):
        write_token_store(
            make_documents_df(spark, []),
            str(tmp_path / "store"),
            get_tokenizer_path(BYTE_BPE_FILE),
            1,
            by_word=True,
        )


def test_job_matches_reference_tokenizer(spark, data_dir):
    expected, start = [], 0
    for doc_id, text in sort_in_storage_order(read_document_texts(data_dir)):
        ids = np.array([*get_reference_token_ids(WORD_BPE_FILE, text), 1], "<u4")
        expected.append((doc_id, start, len(ids), crc32(ids)))
        start += len(ids)
    assert to_multiset(jobs.token_store_audit(spark, data_dir)) == to_multiset(expected)
