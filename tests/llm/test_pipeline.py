"""Tests for the corpus pipeline, using synthetic documents that exercise every stage."""

import corpus_pipeline
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    hash_text,
    make_documents_df,
    library_encoding,
    generate_words,
)
from tests.support import make_df


def text(*seeds):
    return " ".join(word for seed in seeds for word in generate_words(60, seed))


def write_benchmark(spark, output_dir):
    make_df(spark, [(0, text("exam"))], "item_id long, text string").write.parquet(
        str(output_dir / "benchmark.parquet")
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        (10, text("first", "shared")),
        (10, text("first", "shared")),
        (11, text("first", "shared").replace(" ", "\n")),
        (12, text("shared", "second")),
        (13, text("shared")),
        (14, text("third", "exam")),
        (15, text("rescued") + " ###" * 20),
        (16, text("rescued", "fourth")),
        (None, text("nameless")),
    ]
    make_documents_df(spark, rows + EDGE_CASE_ROWS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    write_benchmark(spark, tmp_path)

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    expected = {
        10: text("first", "shared"),
        12: text("second"),
        16: text("rescued", "fourth"),
        None: text("nameless"),
    }
    assert len(encoded_rows) == len(expected)
    for row in encoded_rows:
        assert row.ids == library_encoding().encode_ordinary(expected[row.doc_id])
        assert row.decoded_sha256 == hash_text(expected[row.doc_id])


def test_stages_handle_empty_input_and_preserve_schema(spark, tmp_path):
    write_benchmark(spark, tmp_path)
    docs_df = make_documents_df(spark, [])
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.collect() == [] for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
