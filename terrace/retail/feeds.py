"""Feed specifications for orders and daily targets."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    translate,
    trim,
    when,
)

from terrace.functions import casts
from terrace.operators.documents import DOCUMENT, is_readable, parse_documents
from terrace.operators.mapping import from_document, from_element
from terrace.operators.rules import Rule, Suite
from terrace.plans.spec import FeedSpec, Versions
from terrace.sources.layout import Layout

ORDER_STATUSES = ("created", "paid", "shipped", "delivered", "returned", "cancelled")
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

STORE_DAY_KEYS = ("store_id", "target_date")

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def tidy_status(items: DataFrame) -> DataFrame:
    """Normalize ``status`` by trimming spaces and lowercasing ASCII letters."""
    return items.withColumn(
        "status", translate(trim("status"), ascii_uppercase, ascii_lowercase)
    )


# Each document is a complete version of an order, with one array element per line item.
ORDERS = FeedSpec(
    name="orders",
    array=("products",),
    fields=(
        from_document("id"),
        from_document("ts_received", cast=casts.to_time),
        from_document("order_number"),
        from_document("order_date", "date", cast=casts.to_date),
        from_document("status"),
        from_document("customer_ref"),
        from_document("parent_id"),
        from_element("sku"),
        from_element("quantity", cast=casts.to_whole),
        from_element("price", cast=casts.to_number),
    ),
    load_key=("id",),
    versions=Versions(("id",), "ts_received", amount="quantity * price"),
    layout=Layout.by_month("order_date"),
    optional_rules=(tidy_status,),
    extract_suite=Suite(
        "extract",
        (
            Rule("id_present", "not_null", "id"),
            Rule("time_present", "not_null", "ts_received"),
            Rule("sku_present", "not_null", "sku"),
            Rule("date_form", "matches", "order_date", pattern=_DATE_PATTERN),
        ),
    ),
    transform_suite=Suite(
        "transform",
        (
            Rule("time_typed", "not_null", "ts_received"),
            Rule("date_typed", "not_null", "order_date"),
            Rule("status_known", "in_set", "status", allowed=ORDER_STATUSES),
            Rule("quantity_positive", "between", "quantity", min_value=1),
            Rule("price_not_negative", "between", "price", min_value=0),
        ),
    ),
)

# Each document is one upload of a store's target spreadsheet, with one array element per day. The
# JSON keys are the spreadsheet's column headers.
TARGETS = FeedSpec(
    name="targets",
    array=("payload",),
    fields=(
        from_document("uploaded_at", "ts_sent", cast=casts.to_time),
        from_element("target_date", "Date", cast=casts.to_date),
        from_element("day_of_week", "Day of week"),
        from_element("target_month", "Month"),
        from_element("target_year", "Year", cast=casts.to_whole),
        from_element("gross_revenue", "Gross Revenue", cast=casts.to_number),
        from_element("shipped_orders", "Shipped Orders"),
        from_element("markup", "Markup", cast=casts.to_number),
        from_element("first_time_buyers", "First-time Buyers"),
        from_element("returning_buyers", "Returning Buyers"),
        from_element("dr_media_budget", "DR Media Budget"),
        from_element("aov", "AOV"),
        from_element("omnicos", "OmniCOS"),
        from_element("online_cac", "Online CAC"),
    ),
    load_key=STORE_DAY_KEYS,
    versions=Versions(STORE_DAY_KEYS, "uploaded_at", amount="gross_revenue"),
    layout=Layout.by_month("target_date"),
    whole_file=True,
    extract_suite=Suite(
        "extract",
        (
            Rule("date_present", "not_null", "target_date"),
            Rule("revenue_present", "not_null", "gross_revenue"),
            Rule("date_form", "matches", "target_date", pattern=_DATE_PATTERN),
            Rule("weekday_known", "in_set", "day_of_week", allowed=WEEKDAYS),
            # A plain decimal from 1 to 10. Validated by regex because columns are not cast yet.
            Rule(
                "markup_range",
                "matches",
                "markup",
                pattern=r"0*([1-9](\.[0-9]+)?|10(\.0+)?)",
            ),
            Rule(
                "day_unique",
                "unique",
                "target_date",
                along_with=("store_id", "uploaded_at"),
            ),
        ),
    ),
    transform_suite=Suite(
        "transform",
        (
            Rule("upload_time_typed", "not_null", "uploaded_at"),
            Rule("date_typed", "not_null", "target_date"),
            Rule("revenue_not_negative", "between", "gross_revenue", min_value=0),
            Rule(
                "year_of_date",
                "satisfies",
                "target_year",
                along_with=("target_date",),
                condition="target_year = year(target_date)",
            ),
        ),
    ),
)

# Casts for target spreadsheet columns that may contain display-formatted values.
DISPLAY_CASTS = {
    "target_date": casts.displayed_date,
    "gross_revenue": casts.displayed_number,
    "shipped_orders": casts.displayed_whole,
    "markup": casts.displayed_number,
    "first_time_buyers": casts.displayed_whole,
    "returning_buyers": casts.displayed_whole,
    "dr_media_budget": casts.displayed_number,
    "aov": casts.displayed_number,
    "omnicos": casts.displayed_number,
    "online_cac": casts.displayed_number,
}


def drop_undated(targets: DataFrame) -> DataFrame:
    """Drop rows with a null ``target_date``, such as spreadsheet totals."""
    return targets.filter(isnotnull("target_date"))


# The targets feed with every measure cast to a numeric type. Migrate a live feed with a backfill.
FULLY_TYPED_TARGETS = replace(
    TARGETS,
    fields=tuple(
        replace(f, cast=DISPLAY_CASTS.get(f.name, f.cast)) for f in TARGETS.fields
    ),
    business_rules=(drop_undated,),
)

FEEDS = (ORDERS, TARGETS)

# Analyst-facing staging columns, excluding lineage columns.
ITEM_COLUMNS = (*ORDERS.columns[:2], "store_id", *ORDERS.columns[2:])
TARGET_COLUMNS = ("store_id", *TARGETS.columns)


def with_weekly_loads(spec: FeedSpec) -> FeedSpec:
    """Return a copy of ``spec`` with one load per arrival week (Monday to Sunday)."""
    return replace(spec, slot=timedelta(weeks=1), threshold=0)


def screen_orders(raw: DataFrame) -> DataFrame:
    """Validate order documents, adding the first rejection ``reason`` (null for valid documents)."""
    products = DOCUMENT.at(*ORDERS.array)
    documents = parse_documents(raw).withColumns(
        {
            "_id": DOCUMENT.at("id").text(),
            "_time": DOCUMENT.at("ts_received").text(),
            "_date": DOCUMENT.at("date").text(),
            "_skus": products.texts_of("sku"),
        }
    )
    item_count = coalesce(array_size("_skus"), lit(0))
    reason = (
        when(~is_readable(), "unreadable")
        .when(isnull("_id") | (col("_id") == ""), "no_id")
        .when(casts.to_time("_time").isNull(), "bad_time")
        .when(casts.to_date("_date").isNull(), "bad_date")
        .when(item_count == 0, "no_products")
        .when(
            array_size(array_remove(array_compact("_skus"), "")) < item_count,
            "bad_item",
        )
    )
    return documents.select(*raw.columns, reason.alias("reason"))
