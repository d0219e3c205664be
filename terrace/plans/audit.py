"""The audit log: one JSON document for each run of a rule suite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, inline, lit, struct, to_json

from terrace.functions.clock import utc_now
from terrace.operators.rules import RESULTS_TYPE
from terrace.sources.table import Table

_DOCUMENT_TYPE = f"etl_name string, load_no bigint, suite string, success boolean, results {RESULTS_TYPE}"


def log_outcomes(
    audit_log: Table, etl_name: str, outcomes_df: DataFrame, batch_no: int | None = None
) -> None:
    """Append each row from :meth:`Suite.evaluate` as ``logged_at`` and a JSON document ``src``.

    If ``batch_no`` is given, the entries overwrite any that an earlier attempt logged for that batch.
    """
    document = struct(lit(etl_name).alias("etl_name"), *outcomes_df.columns)
    document_json = to_json(document, {"ignoreNullFields": "false"})
    entries_df = outcomes_df.select(
        utc_now().alias("logged_at"), document_json.alias("src")
    )
    if batch_no is None:
        audit_log.append(entries_df)
    else:
        audit_log.put_batch(entries_df, batch_no)


def read_logged_results(audit_log: Table) -> DataFrame:
    """Return one row per rule per logged run, with the run's overall result as ``suite_success``."""
    runs_df = audit_log.read().select(
        "logged_at", from_json("src", _DOCUMENT_TYPE).alias("run")
    )
    return runs_df.select(
        "logged_at",
        "run.etl_name",
        "run.load_no",
        "run.suite",
        inline("run.results"),
        col("run.success").alias("suite_success"),
    )
