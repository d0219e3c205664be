"""Extract values from parsed JSON documents by path."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, substring, to_json, when

from terrace.functions.outsized_json import ESCAPED, FRAGMENT_MARKER, STAND_INS
from terrace.functions.quoting import quote_name, quote_text

PathSegment = str | int

# Enough optional fraction digits to format the smallest double without an exponent.
_PLAIN_DECIMAL = "0." + "#" * 340

# The first character of a JSON value determines its type; any other character starts a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


@dataclass(frozen=True)
class JsonValue:
    """A JSON path into a variant column, such as ``JsonValue("doc").at("products", 0, "sku")``.

    Keys are case-sensitive and matched literally, so they may contain spaces, hyphens and dots.
    A path that is missing, or that traverses a value of the wrong type, evaluates to null.
    """

    column: str
    path: str = "$"

    def at(self, *segments: PathSegment) -> JsonValue:
        """Return the nested value at the given object keys (strings) and array indices (integers)."""
        return JsonValue(
            self.column, self.path + "".join(map(_format_path_segment, segments))
        )

    def text(self) -> Column:
        """Return a string's content, a number's shortest plain decimal, or otherwise compact JSON.

        Spark already formats numbers that way, except those it stores as doubles (``3.1e2``).
        The string pattern is checked first because the type check is much slower.
        """
        return expr(self._text(self._get("string")))

    def texts(self, paths: Sequence[tuple[PathSegment, ...]]) -> Column:
        """Return a generator expression that emits one row with the :meth:`text` at each of ``paths``.

        All top-level keys are extracted in a single pass. The lambda also keeps the fields out of a
        single generated method, which is too large for the JVM to compile at about ten fields or more.
        """
        top_level_paths = list(
            dict.fromkeys(
                path for path in paths if len(path) == 1 and isinstance(path[0], str)
            )
        )
        named_fields = ", ".join(
            f"{quote_name(key)}: string" for (key,) in top_level_paths
        )
        # Use positional field names because keys may differ only in case.
        positional_fields = ", ".join(
            f"key{i}: string" for i in range(len(top_level_paths))
        )
        struct_expr = f"CAST({self._get(f'struct<{named_fields}>')} AS struct<{positional_fields}>)"
        string_exprs = (
            (
                f"_found.key{top_level_paths.index(path)}"
                if path in top_level_paths
                else self.at(*path)._get("string")
            )
            for path in paths
        )
        text_exprs = ", ".join(
            self.at(*path)._text(string_expr)
            for path, string_expr in zip(paths, string_exprs)
        )
        return inline(
            expr(f"transform(array({struct_expr}), _found -> struct({text_exprs}))")
        )

    def json(self) -> Column:
        """Return the value as compact JSON, or null if it is missing."""
        return expr(_unwrap_fragments(f"to_json({self._get('variant')})"))

    def string(self) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        return when(
            ~expr(self._get("string")).startswith(FRAGMENT_MARKER), self._only("string")
        )

    def integer(self) -> Column:
        """Return the value if it is a JSON number without a fraction or exponent, otherwise null."""
        return self._only("bigint")

    def boolean(self) -> Column:
        """Return the value if it is a JSON boolean, otherwise null."""
        return self._only("boolean")

    def variant(self) -> Column:
        """Return the value as a variant, without conversion."""
        return expr(self._get("variant"))

    def elements(self) -> Column:
        """Return an array's elements as variants, or null for any other value."""
        return expr(self._get("array<variant>"))

    def texts_of(self, key: str) -> Column:
        """Extract ``key`` from each array element as a string, with null where it is missing."""
        quoted_key = quote_name(key)
        return expr(f"{self._get(f'array<struct<{quoted_key}:string>>')}.{quoted_key}")

    def entries(self) -> Column:
        """Return an object as a map from key to variant, or null for any other value."""
        return expr(self._get("map<string,variant>"))

    def keys(self) -> Column:
        """Return an object's keys, or null for any other value."""
        return expr(f"map_keys({self._get('map<string,struct<>>')})")

    def is_object(self) -> Column:
        """Return whether the value is an object."""
        return expr(f"{self._get('struct<>')} IS NOT NULL")

    def length(self) -> Column:
        """Return the length of an array, or 0 for any other value."""
        return expr(f"coalesce(array_size({self._get('array<struct<>>')}), 0)")

    def object_count(self) -> Column:
        """Return the number of array elements that are objects, or 0 if the value is not an array."""
        return expr(
            f"coalesce(array_size(array_compact({self._get('array<struct<>>')})), 0)"
        )

    def _get(self, data_type: str) -> str:
        arguments = (
            quote_name(self.column),
            quote_text(self.path),
            quote_text(data_type),
        )
        return f"try_variant_get({', '.join(arguments)})"

    def _text(self, string_expr: str) -> str:
        return f"""CASE WHEN contains({string_expr}, '{FRAGMENT_MARKER}') THEN {_unwrap_fragments(string_expr)}
                        WHEN (endswith({string_expr}, '.0') OR contains({string_expr}, 'E')) AND {self._is("DOUBLE")}
                        THEN format_number({self._get("double")} + 0D, '{_PLAIN_DECIMAL}')
                        ELSE {string_expr} END"""

    def _is(self, data_type: str) -> str:
        return f"schema_of_variant({self._get('variant')}) = '{data_type.upper()}'"

    def _only(self, data_type: str) -> Column:
        return expr(f"CASE WHEN {self._is(data_type)} THEN {self._get(data_type)} END")


def json_type(json_text: Column) -> Column:
    """Classify compact JSON as ``object``, ``array``, ``string``, ``number``, ``boolean`` or ``null``."""
    first_char = substring(json_text, 1, 1)
    type_col = when(first_char.isNull(), lit(None))
    for character, type_name in _TYPE_BY_FIRST_CHAR.items():
        type_col = type_col.when(first_char == character, type_name)
    return type_col.otherwise("number")


def json_escape(text: Column) -> Column:
    """Escape ``text`` as a JSON string, without the surrounding quotes."""
    quoted = to_json(array(text))
    return substring(quoted, len('["') + 1, F.length(quoted) - len('[""]'))


def _unwrap_fragments(string_expr: str) -> str:
    """Build SQL that restores each fragment in ``string_expr`` to JSON, whether embedded or the whole value."""
    unwrapped_expr = f"""regexp_replace({string_expr}, '"{FRAGMENT_MARKER}([^"]*+)"|^{FRAGMENT_MARKER}', '$1')"""
    for placeholder, character in zip(STAND_INS, ESCAPED):
        unwrapped_expr = (
            f"replace({unwrapped_expr}, '{placeholder}', {quote_text(character)})"
        )
    return unwrapped_expr


def _format_path_segment(step: PathSegment) -> str:
    if isinstance(step, int):
        return f"[{step}]"
    for quote_char in "\"'":
        if quote_char not in step:
            return f"[{quote_char}{step}{quote_char}]"
    raise ValueError(
        f"a key with both kinds of quotation mark can't be addressed: {step}"
    )
