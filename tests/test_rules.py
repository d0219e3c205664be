"""Tests for data quality rule suites and the audit log."""

from terrace.monitoring.audit_log import count_daily_failures
from terrace.operators.rules import Rule, Suite
from terrace.plans.audit import log_outcomes, read_logged_results
from tests.support import to_multiset, make_df

SCHEMA = "load_no int, sku string, price double"
ROWS = [
    (1, "12", 1.0),
    (1, "12", float("nan")),
    (1, "12\n", 9.5),
    (1, None, None),
    (2, "12", 0.0),
]

VALID_RULE_COUNTS = {
    Rule("present", "not_null", "sku"): (4, 1),
    Rule("once", "unique", "sku"): (3, 2),
    Rule("pair_once", "unique", "sku", along_with=("price",)): (3, 0),
    Rule("range", "between", "price", 1, 9.5): (3, 1),
    Rule("open", "between", "price"): (3, 1),
    Rule("known", "in_set", "sku", allowed=("12",)): (3, 1),
    Rule("nothing", "in_set", "sku", allowed=()): (3, 3),
    Rule("form", "matches", "sku", pattern="1|[0-9]+"): (3, 1),
    Rule("cheap", "satisfies", "price", condition="price < 5"): (3, 2),
}
INVALID_RULES = (
    Rule("wrong_case", "not_null", "SKU"),
    Rule("no_column", "not_null", None),
    Rule("odd_kind", "increasing", "price"),
    Rule("text_range", "between", "sku", 0, 1),
    Rule("number_form", "matches", "price", pattern=".*"),
    Rule("no_list", "in_set", "sku"),
    Rule("no_pattern", "matches", "sku"),
    Rule("bad_pattern", "matches", "sku", pattern="a)(b"),
)
SUITE = Suite("checks", (*VALID_RULE_COUNTS, *INVALID_RULES))


def test_failures_are_counted_and_logged_for_each_rule_kind(spark, warehouse):
    audit_log = warehouse.processed("log")
    log_outcomes(
        audit_log, "job", SUITE.evaluate(make_df(spark, ROWS, SCHEMA), by=["load_no"])
    )
    results = read_logged_results(audit_log).filter("load_no = 1").collect()
    assert audit_log.read().count() == 2
    assert {row.name: (row.checked, row.failed, row.success) for row in results} == {
        **{
            rule.name: (*counts, counts[1] == 0)
            for rule, counts in VALID_RULE_COUNTS.items()
        },
        **{rule.name: (None, None, False) for rule in INVALID_RULES},
    }
    assert not any(row.suite_success for row in results)

    uniqueness_df = count_daily_failures(audit_log.read()).filter(
        "rule_kind = 'unique'"
    )
    assert to_multiset(
        uniqueness_df, "checks", "failed_checks", "failing_jobs", "rows_failed"
    ) == to_multiset([(4, 1, 1, 2)])


def test_empty_input_and_empty_suite_both_succeed(spark):
    assert (
        Suite("checks", tuple(VALID_RULE_COUNTS))
        .evaluate(make_df(spark, [], SCHEMA))
        .first()
        .success
    )
    assert Suite("none").evaluate(make_df(spark, ROWS, SCHEMA)).first().success


def test_rows_are_labelled_with_failed_rules(spark):
    labelled_df = SUITE.label(make_df(spark, ROWS, SCHEMA), by=["load_no"])
    assert to_multiset(labelled_df, "failed_rules") == to_multiset(
        [
            ("once,nothing",),
            ("once,range,open,nothing,cheap",),
            ("known,nothing,form,cheap",),
            ("present",),
            ("range,nothing",),
        ]
    )


def test_suite_round_trips_through_table(spark):
    rules = (
        Rule("1", "between", "price", 1.0),
        Rule("2", "in_set", "sku", allowed=("a", "b")),
    )
    rules_df = Suite("wanted", rules).as_table(spark).union(SUITE.as_table(spark))
    assert Suite.stored(rules_df, "wanted") == Suite("wanted", rules)
