"""Infer a feed's array path, column mapping and casts from its documents and a staging table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    map_filter,
    map_keys,
    pmod,
    regexp_extract_all,
    rint,
    signum,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from terrace.functions import casts
from terrace.functions.amounts import total
from terrace.functions.json_values import JsonValue
from terrace.operators.documents import (
    DOCUMENT,
    ELEMENT,
    flatten,
    is_readable,
    parse_documents,
)
from terrace.operators.joins import broadcast_if_few, lookup
from terrace.session import materialize

# A header is a JSON key at either document or array element scope.
_HEADER_KEY = ["scope", "header"]

# A header is common if it appears in at least this fraction of the objects in its scope.
_COMMON_RATIO = 0.5
# A cast is suggested if it succeeds for at least this fraction of a header's values.
_MIN_CAST_RATIO = 0.8
# Treat this fraction as full coverage, to tolerate some dirty data.
_HIGH_COVERAGE_RATIO = 0.95
# Minimum similarity score (0 to 1) for matching a header to a column.
_MIN_SCORE = 0.2

_BUCKETS_PER_DOUBLING = 2
_TEXT_BUCKETS = 64


def find_array(documents: DataFrame) -> str | None:
    """Return the top-level key whose arrays contain the most objects across parsed documents, or None."""
    entries = documents.select(explode(DOCUMENT.entries()))
    object_counts = entries.select(
        "key", JsonValue("value").object_count().alias("objects")
    )
    totals = (
        object_counts.filter("objects > 0")
        .groupBy("key")
        .agg(F.sum("objects").alias("objects"))
    )
    return totals.agg(F.max(struct("objects", "key"))["key"]).first()[0]


def suggest_mapping(raw_df: DataFrame, staging_df: DataFrame) -> DataFrame:
    """Return one row per header with its suggested target ``column_name`` and ``cast_type``.

    Headers are scored against staging columns by name token similarity and value distribution
    overlap. ``match_kind`` is

    * ``mapped`` for common headers, which are greedily matched to columns by descending score;
    * ``renamed`` for a less frequent header that appears only where a mapped one is absent, and is
      treated as its alias, such as ``New Buyers`` for ``First-time Buyers``;
    * ``new`` for all other headers, which require a new column and a backfill.
    """
    documents = materialize(
        parse_documents(raw_df).filter(is_readable()).select(DOCUMENT.column)
    )
    array_key = find_array(documents)
    objects = _extract_objects(documents, array_key)
    key_sets = materialize(
        objects.groupBy("scope", map_keys("entries").alias("keys")).count()
    )
    histograms = materialize(_build_histograms(_explode_entries(objects), _HEADER_KEY))
    headers = materialize(_profile_headers(key_sets, histograms))

    target_columns = [name for name in staging_df.columns if name not in raw_df.columns]
    scores = materialize(
        _score_candidates(headers, histograms, staging_df.select(*target_columns))
    )
    # Safe to collect: each common header appears in at least half of the objects, so the number of
    # common headers is at most twice the average number of keys per object.
    header_by_column = _match_one_to_one(
        scores.filter(col("presence") >= _COMMON_RATIO).collect()
    )

    matches = _build_matches(key_sets, scores, header_by_column)
    default_name = array_join(_tokenize_name(col("header")), "_")
    return headers.join(matches, _HEADER_KEY, "left").select(
        lit(array_key).cast("string").alias("array_path"),
        *_HEADER_KEY,
        coalesce("column_name", default_name).alias("column_name"),
        "cast_type",
        coalesce("match_kind", lit("new")).alias("match_kind"),
        F.round("score", 4).alias("score"),
        "occurrences",
        "presence",
    )


def _extract_objects(documents: DataFrame, array_key: str | None) -> DataFrame:
    """Return the ``entries`` map of each document and of each object in its array."""
    objects = documents.select(
        lit("document").alias("scope"), DOCUMENT.entries().alias("entries")
    )
    if array_key is None:
        return objects
    elements = flatten(documents, DOCUMENT.at(array_key)).filter(ELEMENT.is_object())
    entries_without_array = map_filter("entries", lambda key, _: key != array_key)
    return objects.withColumn("entries", entries_without_array).union(
        elements.select(lit("element"), ELEMENT.entries())
    )


def _explode_entries(objects: DataFrame) -> DataFrame:
    entries = objects.select("scope", explode("entries").alias("header", "value"))
    return entries.select(*_HEADER_KEY, JsonValue("value").text().alias("text"))


def _build_histograms(values_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Build a histogram of ``text`` per group and ``kind``, bucketing numbers by magnitude and strings by hash."""
    counts = (
        values_df.groupBy(*group_keys, "text")
        .count()
        .withColumn("number", casts.to_number("text"))
    )
    number = col("number")
    inferred_type = (
        when(number == rint(number), "bigint")
        .when(number.isNotNull(), "double")
        .when(casts.to_date("text").isNotNull(), "date")
        .when(casts.to_time("text").isNotNull(), "timestamp_ntz")
        .when(col("text") != "", "string")
    )
    log_bucket = signum(number) * floor(_BUCKETS_PER_DOUBLING * log2(1 + F.abs(number)))
    hash_bucket = pmod(xxhash64("text"), _TEXT_BUCKETS)
    bucket = coalesce(log_bucket, when(col("kind") == "string", hash_bucket), lit(0))
    return (
        counts.withColumn("kind", inferred_type)
        .groupBy(*group_keys, "kind", bucket.alias("bucket"))
        .agg(F.sum("count").alias("count"))
    )


def _profile_headers(key_sets: DataFrame, histograms: DataFrame) -> DataFrame:
    def count_values(*type_names: str) -> Column:
        return total(when(col("kind").isin(*type_names), col("count")))

    min_count = greatest(
        _MIN_CAST_RATIO * total(when(isnotnull("kind"), col("count"))), lit(1)
    )
    numeric_count = count_values("bigint", "double")
    cast_type = (
        when(count_values("timestamp_ntz") >= min_count, "timestamp_ntz")
        .when(count_values("date") >= min_count, "date")
        .when(
            (numeric_count >= min_count)
            & (count_values("bigint") >= _HIGH_COVERAGE_RATIO * numeric_count),
            "bigint",
        )
        .when(numeric_count >= min_count, "double")
        .otherwise("string")
    )
    headers = histograms.groupBy(*_HEADER_KEY).agg(
        F.sum("count").alias("occurrences"), cast_type.alias("cast_type")
    )
    with_scope_counts = lookup(
        headers, key_sets.groupBy("scope").agg(F.sum("count").alias("count")), ["scope"]
    )
    return with_scope_counts.withColumn(
        "presence", col("occurrences") / col("count")
    ).drop("count")


def _score_candidates(
    headers: DataFrame, header_histograms: DataFrame, staging_df: DataFrame
) -> DataFrame:
    """Return the similarity ``score`` of each header and column pair that meets the minimum score."""
    strings_df = staging_df.select(
        *(col(name).cast("string") for name in staging_df.columns)
    )
    column_histograms = _build_histograms(
        strings_df.unpivot([], None, "column_name", "text"), ["column_name"]
    )
    overlaps = (
        _normalize_histograms(header_histograms, _HEADER_KEY, "header_share")
        .join(
            _normalize_histograms(column_histograms, ["column_name"], "column_share"),
            ["kind", "bucket"],
        )
        .groupBy(*_HEADER_KEY, "column_name")
        .agg(F.sum(least("header_share", "column_share")).alias("overlap"))
    )
    header_tokens = _tokenize_name(col("header"))
    column_tokens = _tokenize_name(col("column_name"))
    dice_numerator = 2 * size(array_intersect(header_tokens, column_tokens))
    name_similarity = coalesce(
        try_divide(dice_numerator, size(header_tokens) + size(column_tokens)), lit(0)
    )
    return (
        headers.withColumn("column_name", explode(lit(staging_df.columns)))
        .join(overlaps, [*_HEADER_KEY, "column_name"], "left")
        .withColumn("score", (name_similarity + coalesce("overlap", lit(0))) / 2)
        .filter(col("score") >= _MIN_SCORE)
    )


def _normalize_histograms(
    histograms: DataFrame, group_keys: Sequence[str], output_column: str
) -> DataFrame:
    # Window partitions stay small because the range of a double bounds the number of buckets per group.
    fraction = col("count") / F.sum("count").over(Window.partitionBy(*group_keys))
    return histograms.filter(isnotnull("kind")).select(
        *group_keys, "kind", "bucket", fraction.alias(output_column)
    )


def _tokenize_name(name: Column) -> Column:
    return regexp_extract_all(lower(name), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _match_one_to_one(scores: list[Row]) -> dict[str, tuple[str, str]]:
    """Greedily match columns to ``(scope, header)`` pairs by descending score, using each at most once."""
    header_by_column = {}
    for row in sorted(
        scores, key=lambda row: (-row.score, row.scope, row.header, row.column_name)
    ):
        if (
            row.column_name not in header_by_column
            and (row.scope, row.header) not in header_by_column.values()
        ):
            header_by_column[row.column_name] = (row.scope, row.header)
    return header_by_column


def _build_matches(
    key_sets: DataFrame, scores: DataFrame, header_by_column: dict[str, tuple[str, str]]
) -> DataFrame:
    """Return the mapped headers, plus each renamed header with the best-scoring column whose header it replaces."""
    mapped_df = key_sets.sparkSession.createDataFrame(
        [(column, *header) for column, header in header_by_column.items()],
        "column_name string, scope string, usual string",
    )
    exclusive_count = total(when(~array_contains("keys", col("usual")), col("count")))
    is_paired = col("header") == col("usual")
    candidates = (
        key_sets.withColumn("header", explode("keys"))
        .join(broadcast_if_few(mapped_df, len(header_by_column)), "scope")
        .groupBy(*_HEADER_KEY, "column_name", is_paired.alias("is_paired"))
        .agg(
            (exclusive_count >= _HIGH_COVERAGE_RATIO * F.sum("count")).alias(
                "stands_in"
            )
        )
        .filter("is_paired OR stands_in")
    )
    best_candidate = F.max(struct("is_paired", "score", "column_name")).alias("best")
    best_matches = (
        candidates.join(scores, [*_HEADER_KEY, "column_name"])
        .groupBy(*_HEADER_KEY)
        .agg(best_candidate)
    )
    match_kind = when(col("best.is_paired"), "mapped").otherwise("renamed")
    return best_matches.select(
        *_HEADER_KEY, "best.column_name", "best.score", match_kind.alias("match_kind")
    )
