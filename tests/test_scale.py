"""Tests for behavior at scale: skew handling, scan pruning and saturated sketches."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    isnull,
    lit,
    nullif,
    spark_partition_id,
)

from terrace.monitoring.arrivals import compute_arrival_delays
from terrace.operators.joins import lacking_keys
from terrace.operators.keyed import delete_keys, keep_greatest, merge, replace_if_newer
from terrace.operators.ordered import with_lag_and_lead
from terrace.operators.reconcile import filter_settled_rows
from terrace.operators.sketches import build_distinct_sketches, find_frequent_values
from terrace.retail.feeds import FEEDS, ORDERS
from terrace.sources.parquet import read_table
from tests.support import settings

# Lower the thresholds so that Spark treats about 100,000 rows as a large table.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}
NUM_ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(0, NUM_ROWS, numPartitions=8).selectExpr(
            "if(id % 3 = 0, -1, id) AS k", "id AS t"
        )


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: keep_greatest(df, ["k"], "t"),
        lambda df: lacking_keys(df, df.filter("t < 9"), ["k"]),
    ],
    ids=["keep_greatest", "lacking_keys"],
)
def test_joins_split_skewed_partitions(skewed, operator, capsys):
    result_df = operator(skewed).groupBy("k").agg(F.max("t").alias("t")).agg(F.sum("t"))
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df, capsys)


@pytest.mark.parametrize(
    "write",
    [
        lambda df, batch_df: delete_keys(df, batch_df, ["k"]),
        lambda df, batch_df: replace_if_newer(df, batch_df, ["k"], "t"),
        lambda df, batch_df: merge(df, batch_df, ["k"], ["t"]),
    ],
    ids=["delete_keys", "replace_if_newer", "merge"],
)
def test_null_keys_do_not_cause_skew_with_aqe_disabled(spark, skewed, write):
    df = skewed.withColumn("k", nullif("k", lit(-1)))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        result_df = write(df, df.filter("k < 9")).withColumn(
            "task", spark_partition_id()
        )
        null_key_counts = [
            task.rows
            for task in result_df.groupBy("task")
            .agg(count_if(isnull("k")).alias("rows"))
            .collect()
        ]
    assert sum(null_key_counts) == NUM_ROWS / 3
    assert max(null_key_counts) < NUM_ROWS / 10


def test_lag_and_lead_distribute_skewed_key_across_partitions(skewed):
    result_df = with_lag_and_lead(skewed, ["k"], ["t"], "t").withColumn(
        "task", spark_partition_id()
    )
    tasks = (
        result_df.groupBy("task")
        .agg(count("*").alias("rows"), F.max("previous"))
        .collect()
    )
    assert max(task.rows for task in tasks) < NUM_ROWS / 10


def test_documents_are_parsed_once_and_never_shuffled(spark, data_dir, capsys):
    raw_df = read_table(spark, data_dir, "raw_orders")
    items_df = ORDERS.transform(ORDERS.normalize(raw_df)).filter(
        "id IS NOT NULL AND quantity > 1"
    )
    for df in (items_df, compute_arrival_delays(raw_df, ORDERS.field("ts_received"))):
        plan = get_query_plan(df, capsys)
        assert plan.count("parseJson") == 1
        assert "Exchange" not in plan


@pytest.mark.parametrize("spec", FEEDS, ids=lambda spec: spec.name)
def test_normalize_extracts_each_array_once_and_stays_under_jit_method_size_limit(
    spark, data_dir, spec, capsys
):
    items_df = spec.normalize(read_table(spark, data_dir, f"raw_{spec.name}"))
    assert get_query_plan(items_df, capsys).count("ArrayType(VariantType") == 1
    items_df.explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_cutoff_filter_is_pushed_down_to_scan(spark, data_dir, capsys):
    items_df = read_table(spark, data_dir, "stg_order_items")
    plan = get_query_plan(
        filter_settled_rows(items_df, "ts_received", date(2024, 3, 1)).select("id"),
        capsys,
    )
    assert "LessThan(ts_received,2024-03-01T00:00)" in plan
    assert "ReadSchema: struct<id:string,ts_received:timestamp_ntz>" in plan


def test_saturated_sketches_are_within_tolerance_and_ignore_order_and_duplicates(spark):
    unique_df = spark.range(0, 300_000, numPartitions=2).selectExpr(
        "'once' AS side", "id"
    )
    duplicated_df = spark.range(0, 900_000, numPartitions=7).selectExpr(
        "'mixed'", "id * 7919 % 300000"
    )
    estimates_df = build_distinct_sketches(
        unique_df.union(duplicated_df), ["side"], ["id"]
    ).select("side", "estimate")
    estimates = dict(estimates_df.collect())
    assert estimates["once"] == estimates["mixed"] == pytest.approx(300_000, rel=0.03)


def test_finds_frequent_values_in_long_tailed_distribution(spark):
    sku_expr = "if(id % 100 = 0, 'hot', if(id % 250 = 1, 'warm', if(id % 5 > 1, string(id), NULL)))"
    df = spark.range(0, 200_000, numPartitions=5).selectExpr(f"{sku_expr} AS sku")
    (heavy_hitter,) = find_frequent_values(df, ["sku"], share=0.01).collect()
    assert (heavy_hitter.key_value, heavy_hitter.total_rows) == ("hot", 200_000)
    assert heavy_hitter.estimated_rows == pytest.approx(2000, abs=500)
