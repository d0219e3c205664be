"""Tests for JSON parsing, path extraction and flattening. The malformed documents are synthetic."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from terrace.discovery.schema import profile_json_paths
from terrace.functions.json_values import JsonValue, json_escape
from terrace.operators.documents import (
    DOCUMENT,
    flatten_outer,
    is_readable,
    parse_documents,
)
from terrace.operators.mapping import from_document, from_element, normalize
from terrace.operators.records import validate_records, repair_records, split_records
from terrace.retail.bundles import flatten_bundles
from terrace.retail.feeds import ORDERS, screen_orders
from tests.orders import make_order_document, make_raw_df
from tests.support import to_multiset, make_df


def sources(spark, texts):
    return make_df(spark, [(text,) for text in texts], "src string")


def read(spark, texts, column):
    return dict(parse_documents(sources(spark, texts)).select("src", column).collect())


def test_only_single_strict_json_object_is_readable(spark):
    valid = [
        "{}",
        ' \t\r\n{"a": 1}\n',
        '{"a": {"a": 1}, "A": "],"}',
        '{"a":' + "[" * 900 + "]" * 900 + "}",
    ]
    invalid = [
        None,
        "",
        " ",
        "null",
        "[{}]",
        '"{}"',
        "5",
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "{a: 1}",
    ]
    invalid += [
        '{"a": 1, "a": 2}',
        '{"b": [{"a": 1, "\\u0061": 2}]}',
        '{"a": NaN}',
        '{"a": 01}',
    ]
    invalid += [
        '{"a": "\t"}',
        "{} x",
        "{}{}",
        "{}}",
        "{}]",
        "{},",
        "{},1",
        "{},1]",
        "{} // note",
    ]
    assert read(spark, valid + invalid, is_readable()) == {
        text: text in valid for text in valid + invalid
    }


def test_deeply_nested_documents_are_validated_strictly(spark):
    def make_nested_json(value):
        return '{"a":[' * 20_000 + value + "]}" * 20_000

    valid = ["", "1, 2", ' { "b" : [ ] , "c" : { } } ', '"]}"']
    invalid = [
        "1,",
        ",1",
        "1 2",
        '{"b"}',
        '{"b":}',
        '{"b":1,}',
        "{1:2}",
        '{"b":1,"b":2}',
        "[}",
        "[",
        "]",
        "NaN",
        "01",
    ]
    expected = {
        make_nested_json(value): value in valid for value in valid + invalid
    } | {make_nested_json("") + "x": False}
    assert read(spark, expected, is_readable()) == expected


def test_extracts_items_and_paths_from_documents_exceeding_parser_limits(spark):
    oversized_entries = {
        "deep": '"note": ' + '{"k\\"":[' * 600 + '"\\n"' + "]}" * 600,
        "string": f'"note": "{"x" * 20_000_001}"',
        "key": f'"note": {{"{"k" * 50_001}":1.5}}',
        "number": f'"note": {"7" * 1001}',
    }
    raw_df = make_raw_df(
        spark,
        *(
            f"{make_order_document(name, '07-01', 'a')[:-1]}, {entry}}}"
            for name, entry in oversized_entries.items()
        ),
    )
    items_df = ORDERS.transform(
        ORDERS.with_fields(from_document("note")).normalize(raw_df)
    )
    assert to_multiset(
        items_df, "id", "sku", "quantity", "price", "note"
    ) == to_multiset(
        (name, "a", 1, 10.5, entry.removeprefix('"note": ').strip('"'))
        for name, entry in oversized_entries.items()
    )
    profile_df = profile_json_paths(raw_df)
    assert (
        profile_df.filter("json_path = '/products/*/sku'").first().document_count == 4
    )
    assert profile_df.filter("startswith(json_path, '/note/k\"')").count() == 1200


def test_oversized_numbers_preserve_type_and_precision(spark):
    digits = "1234567890" * 4
    text = f'{{"p": [{digits}, "{digits}", {{"n": -1e-400}}, 1e99999]}}'
    elements_df = flatten_outer(
        parse_documents(sources(spark, [text])), DOCUMENT.at("p")
    )
    assert to_multiset(elements_df, "element_type", "element_json") == to_multiset(
        [
            ("number", digits),
            ("string", f'"{digits}"'),
            ("object", f'{{"n":-0.{"0" * 399}1}}'),
            ("number", "1e99999"),
        ]
    )
    assert read(spark, [text], DOCUMENT.at("p", 0).string()) == {text: None}


def test_flatten_bundles_handles_any_depth_without_shuffle(spark, capsys):
    product = (
        '{"quantity": 1, "bundle": [' * 700
        + '{"sku": "core", "quantity": "2.5"}, 7'
        + "]}" * 700
    )
    order = f'{{"id": 5, "products": [null, {{"sku": "box", "quantity": 2, "\\u0062undle": [{product}]}}]}}'
    flattened_df = flatten_bundles(make_raw_df(spark, order, order + "x"))
    assert to_multiset(flattened_df) == to_multiset(
        [
            (1, "5", 1, "box", "/0" * 701, "core", 6),
            (1, "5", 1, "box", "/0" * 700 + "/1", None, None),
        ]
    )
    flattened_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_values_are_rendered_as_text(spark):
    text_by_json_value = {
        '" 007 "': " 007 ",
        '"1.0E3"': "1.0E3",
        '"310.0"': "310.0",
        '"caf\\u00e9"': "café",
        "310.0": "310",
        "3.1e2": "310",
        "1.50": "1.5",
        "1E21": "1" + "0" * 21,
        "-2.5e-7": "-0.00000025",
        "12345678901234567890": "12345678901234567890",
        "1234567890" * 4: "1234567890" * 4,
        "1e999": "1" + "0" * 999,
        "true": "true",
        "null": None,
        '[ 1, {"k" : "v"} ]': '[1,{"k":"v"}]',
    }
    expected = {f'{{"a": {value}}}': text for value, text in text_by_json_value.items()}
    assert read(spark, expected, DOCUMENT.at("a").text()) == expected


def test_paths_match_keys_literally_and_return_null_on_type_mismatch(spark):
    text = json.dumps(
        {"AOV": 1, "a.b": 2, "a": {"b": 3}, 'say "x"': 4, "it's \\": 5, "list": [6]}
    )
    expected_by_path = {
        ("aov",): None,
        ("a.b",): "2",
        ("a", "b"): "3",
        ('say "x"',): "4",
        ("it's \\",): "5",
        ("list", 0): "6",
        ("list", 1): None,
        ("list", "0"): None,
        ("a", 0): None,
        ("AOV", "x"): None,
    }
    values_df = parse_documents(sources(spark, [text])).select(
        *(DOCUMENT.at(*path).text() for path in expected_by_path)
    )
    assert list(values_df.first()) == list(expected_by_path.values())
    with pytest.raises(ValueError):
        JsonValue("doc").at("both ' and \"")


def test_typed_accessors_do_not_coerce_values(spark):
    value = DOCUMENT.at("a")
    texts = ['{"a": "1"}', '{"a": 1}', '{"a": 1.5}', '{"a": true}', '{"a": "true"}']
    actual = read(
        spark, texts, struct(value.string(), value.integer(), value.boolean())
    )
    assert [tuple(actual[text]) for text in texts] == [
        ("1", None, None),
        (None, 1, None),
        (None, None, None),
        (None, None, True),
        ("true", None, None),
    ]


def test_json_escape_round_trips(spark):
    text = 'a"b\\c\nd é'
    assert (
        json.loads(f'"{spark.range(1).select(json_escape(lit(text))).first()[0]}"')
        == text
    )


def test_order_explodes_to_one_row_per_product(spark):
    products = [
        {"sku": "001", "quantity": 1},
        {"sku": 2, "quantity": "2.5"},
        None,
        "003",
    ]
    order = json.dumps(
        {"order_number": "1234", "date": "2021-08-04", "products": products}
    )
    empty_orders = [
        '{"products": []}',
        '{"products": {"sku": "1"}}',
        '{"products": 5}',
        "{}",
        None,
    ]
    items_df = ORDERS.transform(
        ORDERS.normalize(sources(spark, [order, *empty_orders]))
    )
    order_date = date(2021, 8, 4)
    assert to_multiset(
        items_df, "element_index", "order_number", "order_date", "sku", "quantity"
    ) == to_multiset(
        [
            (0, "1234", order_date, "001", 1),
            (1, "1234", order_date, "2", 3),
            (2, "1234", order_date, None, None),
            (3, "1234", order_date, None, None),
        ]
    )


def test_keep_empty_retains_documents_without_elements(spark):
    raw_df = sources(
        spark,
        [
            make_order_document("1", "07-01"),
            make_order_document("2", "07-01", "a"),
            "broken",
        ],
    )
    normalized_df = replace(ORDERS, keep_empty=True).normalize(raw_df)
    assert to_multiset(normalized_df, "id", "element_index", "sku") == to_multiset(
        [("1", None, None), ("2", 0, "a")]
    )


def test_flatten_outer_keeps_every_document(spark):
    without_elements = [
        '{"p": []}',
        '{"p": {}}',
        '{"p": null}',
        '{"p": 5}',
        "{}",
        "broken",
    ]
    with_elements = ['{"p": [-1, null, {"a": 2}]}', '{"p": {"k": "v"}}']
    documents_df = parse_documents(sources(spark, with_elements + without_elements))
    assert to_multiset(flatten_outer(documents_df, DOCUMENT.at("p"))) == to_multiset(
        [
            (0, None, "number", "-1"),
            (1, None, "null", "null"),
            (2, None, "object", '{"a":2}'),
            (None, "k", "string", '"v"'),
            *[(None, None, None, None)] * len(without_elements),
        ]
    )


SCALARS = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**30), 10**30),
    st.floats(-1e15, 1e15)
    .map(lambda number: float(f"{number:.9g}") + 0.0)
    .filter(lambda n: abs(n) > 1e-99),
    st.text(max_size=8),
)
ELEMENTS = st.one_of(
    SCALARS, st.dictionaries(st.sampled_from(["v", "V", "v "]), SCALARS)
)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    derandomize=True,
)
@given(arrays=st.lists(st.lists(ELEMENTS, max_size=5), min_size=15, max_size=30))
def test_normalize_matches_python_json(spark, arrays):
    def to_text(value):
        if isinstance(value, float):
            return format(Decimal(repr(value)).normalize(), "f")
        return value if value is None or isinstance(value, str) else json.dumps(value)

    texts = [
        json.dumps({"a": array}, indent=n % 2 or None) for n, array in enumerate(arrays)
    ]
    raw_df = make_df(spark, enumerate(texts), "raw_id int, src string")
    assert to_multiset(normalize(raw_df, ["a"], [from_element("v")])) == to_multiset(
        (n, index, to_text(element.get("v")) if isinstance(element, dict) else None)
        for n, array in enumerate(arrays)
        for index, element in enumerate(array)
    )


def test_split_records_preserves_line_numbers(spark):
    files = [
        ("lines", '{}\r\n\n \t\nbad\n{"a": "\\n"}'),
        ("sheets", "{\n}\n"),
        ("lines", None),
    ]
    records_df = validate_records(
        split_records(make_df(spark, files, "feed string, body string"), ["sheets"])
    )
    assert to_multiset(
        records_df.filter("readable IS NOT NULL"), "line_no", "src", "readable"
    ) == to_multiset(
        [
            (1, "{}", True),
            (4, "bad", False),
            (5, '{"a": "\\n"}', True),
            (1, "{\n}\n", True),
        ]
    )


def test_repair_records_applies_only_lossless_fixes(spark):
    long_note = "x\\\\" * 30_000
    expected = {
        '{"a": [1,\n], "b": ",}\\",]",}': (
            "stray_characters",
            '{"a": [1\n], "b": ",}\\",]"}',
        ),
        f'{{"note": "{long_note}",}}': (
            "stray_characters",
            f'{{"note": "{long_note}"}}',
        ),
        "\N{BYTE ORDER MARK}{}": ("stray_characters", "{}"),
        '{"a": "cut,}': ("malformed", None),
        "{'a': 1}": ("malformed", None),
        '{"a": [ ,]}': ("malformed", None),
        "[1,]": ("no_object", None),
        " ": ("blank", None),
        None: ("blank", None),
    }
    repaired_df = repair_records(sources(spark, [*expected, '{"fine": true}']))
    assert {src: tuple(result) for src, *result in repaired_df.collect()} == expected


def test_screen_orders_returns_first_rejection_reason(spark):
    expected_reasons = {
        make_order_document("1", "07-01", "a"): None,
        make_order_document(7, "07-01", 5): None,
        "{": "unreadable",
        make_order_document("", "07-01", date="never"): "no_id",
        make_order_document("1", "07-01", ts_received="2024-07-01"): "bad_time",
        make_order_document("1", "07-01", date="2024-02-30"): "bad_date",
        make_order_document("1", "07-01"): "no_products",
        make_order_document("1", "07-01", products={"sku": "a"}): "no_products",
        make_order_document("1", "07-01", "a", ""): "bad_item",
        make_order_document("1", "07-01", products=[{"SKU": "a"}]): "bad_item",
        make_order_document("1", "07-01", products=["a"]): "bad_item",
    }
    assert (
        dict(screen_orders(sources(spark, expected_reasons)).collect())
        == expected_reasons
    )


def test_batch_extraction_matches_per_field_extraction(spark):
    body = '"a": 3.1e2, "A": "1.0", "a.b": {"c": [1e999]}, "`x` \'y\'": true, "": 1.50, "list": [null, "z"]'
    texts = [
        "{" + body + "}",
        "{" + body.replace("1e999", "7") + "}",
        '{"a": null}',
        "[]",
        None,
    ]
    top_level_paths = [
        ("a",),
        ("A",),
        ("a",),
        ("a.b",),
        ("`x` 'y'",),
        ("",),
        ("absent",),
    ]
    nested_paths = [("a.b", "c", 0), ("list", 1), (0,), ()]
    documents_df = parse_documents(sources(spark, texts))
    for paths in (top_level_paths + nested_paths, nested_paths):
        per_field_df = documents_df.select(
            "src", *(DOCUMENT.at(*path).text() for path in paths)
        )
        assert to_multiset(
            documents_df.select("src", DOCUMENT.texts(paths))
        ) == to_multiset(per_field_df)
