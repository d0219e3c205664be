"""Fallback parser for the rare documents that exceed Spark's JSON limits or would lose precision.

Spark's parser fails at 1,000 levels of nesting and on very long strings, keys and numbers, and it
converts any number beyond 38 digits to a double. This module parses such documents, without those
limits, into the same variants that Spark produces. Values that a variant can't represent, or Spark
can't traverse, are stored as *fragments*: JSON text in a marker-prefixed string, which
:class:`JsonValue` restores to the original JSON.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator
from decimal import Decimal
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa

# Unicode noncharacters, which are reserved for internal use. In a fragment, the placeholders replace
# the characters that Spark would escape when serializing the fragment's string as JSON.
FRAGMENT_MARKER = "\ufdd0\ufdef"
ESCAPED, STAND_INS = '"\\', "\ufdd1\ufdd2"

_MAX_VARIANT_DEPTH = 100
_WHITESPACE_PATTERN = re.compile(r"[ \t\r\n]*")
# Exponents of five or more digits stay in scientific notation, as the plain decimal would be too long.
_HUGE_EXPONENT_PATTERN = re.compile(r"[eE][+-]?0*[1-9]\d{4}")
_VARIANT_TYPE = pa.struct({"value": pa.binary(), "metadata": pa.binary()})

# Header bytes in Parquet's variant encoding, with four-byte sizes throughout.
_CONSTANTS = {None: b"\x00", True: b"\x04", False: b"\x08"}
_LONG = b"\x18"
_STRING = b"\x40"
_ARRAY = b"\x1f"
_OBJECT = b"\x7e"
_METADATA = b"\xc1"


class JsonNumber(str):
    """A JSON number stored as its source text."""

    def plain(self) -> str:
        """Return the shortest plain decimal representation."""
        if _HUGE_EXPONENT_PATTERN.search(self):
            return str(self)
        number = Decimal(self)
        digits = format(number, "f") if number else "0"
        return digits.rstrip("0").rstrip(".") if "." in digits else digits


def parse_json_objects(texts: pa.Array) -> Iterator[dict | None]:
    """Yield a dict for each string that is a single strict JSON object of any size or depth, otherwise None."""
    decoder = json.JSONDecoder(
        object_pairs_hook=_build_unique_key_dict,
        parse_int=JsonNumber,
        parse_float=JsonNumber,
        parse_constant=_raise_unexpected,
    )
    for text in texts.fill_null("").to_pylist():
        try:
            try:
                value = decoder.decode(text)
            except RecursionError:
                value = _decode_with_stack(decoder, text)
        except ValueError:
            value = None
        yield value if isinstance(value, dict) else None


def as_text(value: Any) -> str | None:
    """Format a value from :func:`parse_json_objects` the same way as :meth:`JsonValue.text`."""
    if value is None:
        return None
    return (
        _encode_utf8(value).decode() if type(value) is str else _to_compact_json(value)
    )


def to_variants(texts: pa.Array) -> pa.Array:
    """Encode each strict JSON object as a single-element variant array; all other inputs become null."""
    documents = zip(
        np.flatnonzero(texts.is_valid()), parse_json_objects(texts.drop_null())
    )
    variants = {
        row_index: _encode_variant([document])
        for row_index, document in documents
        if document is not None
    }
    # Spark requires both the value and metadata fields, even when the variant is null.
    variant_lookup = pa.array(
        [{"value": b"", "metadata": b""}, *variants.values()], _VARIANT_TYPE
    )
    indices = np.zeros(len(texts), np.int64)
    indices[list(variants)] = np.arange(len(variants)) + 1
    return pa.StructArray.from_arrays(
        variant_lookup.take(indices).flatten(),
        fields=list(_VARIANT_TYPE),
        mask=pa.array(indices == 0),
    )


def _raise_unexpected(found: str) -> None:
    raise ValueError(f"unexpected {found!r}")


def _build_unique_key_dict(pairs: list[tuple[str, Any]]) -> dict:
    entries = dict(pairs)
    if len(entries) < len(pairs):
        raise ValueError("a key is repeated")
    return entries


def _decode_with_stack(decoder: json.JSONDecoder, text: str) -> Any:
    """Parse JSON iteratively, using ``decoder`` only for scalars.

    Each stack entry holds an open container's closing delimiter and the items parsed so far.
    """
    stack: list[tuple[str, list]] = [("", [])]
    pos, after_item = 0, False
    while True:
        pos = _WHITESPACE_PATTERN.match(text, pos).end()
        (closing_char, items), char = stack[-1], text[pos : pos + 1]
        at_key = closing_char == "}" and len(items) % 2 == 0
        if not closing_char and after_item:
            return _raise_unexpected(char) if char else items[0]
        if (
            closing_char
            and char == closing_char
            and (after_item or not items)
            and (at_key or closing_char == "]")
        ):
            stack.pop()
            stack[-1][1].append(
                items
                if closing_char == "]"
                else _build_unique_key_dict(list(zip(items[::2], items[1::2])))
            )
            pos, after_item = pos + 1, True
        elif after_item and char == (
            ":" if closing_char == "}" and not at_key else ","
        ):
            pos, after_item = pos + 1, False
        elif after_item or (at_key and char != '"'):
            _raise_unexpected(char)
        elif char in ("{", "["):
            stack.append(("}" if char == "{" else "]", []))
            pos += 1
        else:
            scalar, pos = decoder.raw_decode(text, pos)
            items.append(scalar)
            after_item = True


def _to_compact_json(value: Any) -> str:
    """Serialize to compact JSON with sorted keys, matching Spark. Delimiters are pushed on the stack as bytes."""
    chunks, stack = [], [value]
    while stack:
        value = stack.pop()
        if isinstance(value, dict):
            entries = (
                part
                for key in reversed(_sorted_keys(value))
                for part in (b",", value[key], b":", key)
            )
            stack += [b"}", *list(entries)[1:], b"{"]
        elif isinstance(value, list):
            stack += [
                b"]",
                *[part for item in reversed(value) for part in (b",", item)][1:],
                b"[",
            ]
        elif isinstance(value, bytes):
            chunks.append(value)
        else:
            chunks.append(
                _encode_utf8(
                    value.plain()
                    if isinstance(value, JsonNumber)
                    else json.dumps(value, ensure_ascii=False)
                )
            )
    return b"".join(chunks).decode()


def _encode_variant(value: Any) -> dict[str, bytes]:
    field_id_by_key: dict[str, int] = {}

    def encode(value: Any, depth: int) -> bytes:
        if value is None or isinstance(value, bool):
            return _CONSTANTS[value]
        if type(value) is str:
            return _STRING + _sizes([len(_encode_utf8(value))]) + _encode_utf8(value)
        if isinstance(value, JsonNumber) and re.fullmatch(r"-?\d{1,18}", value):
            return _LONG + struct.pack("<q", int(value))
        if isinstance(value, JsonNumber) or depth == _MAX_VARIANT_DEPTH:
            return encode(
                FRAGMENT_MARKER
                + _to_compact_json(value).translate(str.maketrans(ESCAPED, STAND_INS)),
                depth,
            )
        if isinstance(value, list):
            return (
                _ARRAY
                + _sizes([len(value)])
                + _pack_with_offsets([encode(item, depth + 1) for item in value])
            )
        keys = _sorted_keys(value)
        field_ids = [
            field_id_by_key.setdefault(key, len(field_id_by_key)) for key in keys
        ]
        return (
            _OBJECT
            + _sizes([len(keys), *field_ids])
            + _pack_with_offsets([encode(value[key], depth + 1) for key in keys])
        )

    encoded = encode(value, 0)
    keys = list(map(_encode_utf8, field_id_by_key))
    return {
        "value": encoded,
        "metadata": _METADATA + _sizes([len(keys)]) + _pack_with_offsets(keys),
    }


def _sorted_keys(entries: dict) -> list[str]:
    return sorted(entries, key=lambda key: key.encode("utf-16-be", "replace"))


def _encode_utf8(text: str) -> bytes:
    return text.encode(errors="replace")


def _sizes(values: list[int]) -> bytes:
    return struct.pack(f"<{len(values)}I", *values)


def _pack_with_offsets(parts: list[bytes]) -> bytes:
    return b"".join([_sizes([0, *accumulate(map(len, parts))]), *parts])
