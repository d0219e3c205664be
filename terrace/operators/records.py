"""Split landed files into records, then validate and repair the records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    posexplode,
    regexp_replace,
    split,
    when,
)

from terrace.operators.documents import (
    DOCUMENT,
    SOURCE_COLUMN,
    is_readable,
    parse_documents,
)

_NON_BLANK_PATTERN = r"[^ \t\r\n]"
_OBJECT_START_PATTERN = r"\A[ \t\r\n]*\{"

# Matches a leading byte order mark or a trailing comma. String literals and commas with no
# preceding value are captured in group 1 so that the replacement leaves them unchanged.
_JSON_REPAIR_PATTERN = (
    r'(?s)\A\uFEFF|("(?:[^"\\]++|\\.)*+"?|[\[{][ \t\r\n]*+,)|,(?=[ \t\r\n]*+[\]}])'
)


def split_records(files_df: DataFrame, whole_file_feeds: Sequence[str]) -> DataFrame:
    """Explode each file's ``body`` into one row per record, replacing it with ``line_no`` and ``src``.

    For ``whole_file_feeds`` the entire body is one record; otherwise each line is a record, without
    its LF or CRLF. Line numbers start at 1, and an empty file produces one empty line.
    """
    body = coalesce("body", lit(""))
    is_whole_file = col("feed").isin(list(whole_file_feeds))
    records = when(is_whole_file, array(body)).otherwise(split(body, r"\r?\n"))
    records_df = files_df.select(
        "*", posexplode(records).alias("line_no", SOURCE_COLUMN)
    ).drop("body")
    return records_df.withColumn("line_no", col("line_no").cast("bigint") + 1)


def validate_records(records_df: DataFrame) -> DataFrame:
    """Add a ``readable`` flag for whether ``src`` is a strictly valid JSON object, or null if it is blank."""
    readable = when(col(SOURCE_COLUMN).rlike(_NON_BLANK_PATTERN), is_readable())
    return (
        parse_documents(records_df)
        .withColumn("readable", readable)
        .drop(DOCUMENT.column)
    )


def repair_records(records_df: DataFrame) -> DataFrame:
    """Return the corrupt records with their ``fault`` and, where safely repairable, ``repaired_src``.

    Trailing commas and a byte order mark carry no information, so they are removed and reported as
    ``stray_characters``. The other faults are ``blank``, ``no_object`` and ``malformed``. Those
    records can't be repaired without guessing their content, so they must be resent.
    """
    corrupt_df = (
        parse_documents(records_df).filter(~is_readable()).drop(DOCUMENT.column)
    )
    cleaned_src = regexp_replace(SOURCE_COLUMN, _JSON_REPAIR_PATTERN, "$1")
    revalidated_df = validate_records(
        corrupt_df.withColumns(
            {"_sent": col(SOURCE_COLUMN), SOURCE_COLUMN: cleaned_src}
        )
    )
    readable = col("readable")
    error_type = (
        when(readable.isNull(), "blank")
        .when(readable, "stray_characters")
        .when(col(SOURCE_COLUMN).rlike(_OBJECT_START_PATTERN), "malformed")
        .otherwise("no_object")
    )
    output_cols = {
        SOURCE_COLUMN: col("_sent"),
        "fault": error_type,
        "repaired_src": when(readable, col(SOURCE_COLUMN)),
    }
    return revalidated_df.withColumns(output_cols).drop("_sent", "readable")
