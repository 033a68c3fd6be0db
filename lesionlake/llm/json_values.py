"""Strict parsing, canonical serialization and schema validation for the JSON in tool calls."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import suppress
from typing import Any

# More deeply nested values are rejected at parse time to prevent stack overflows downstream.
MAX_DEPTH = 100

_PYTHON_TYPES = {
    "object": (dict,),
    "array": (list,),
    "string": (str,),
    "integer": (int,),
    "number": (int, float),
    "boolean": (bool,),
    "null": (type(None),),
}
_BOUND_KEYWORDS = {
    int: ("minimum", "maximum"),
    float: ("minimum", "maximum"),
    str: ("minLength", "maxLength"),
    list: ("minItems", "maxItems"),
}
_SUPPORTED_KEYWORDS = {
    *(
        "type",
        "enum",
        "properties",
        "required",
        "additionalProperties",
        "items",
        "title",
        "description",
        "default",
    ),
    *(keyword for bounds in _BOUND_KEYWORDS.values() for keyword in bounds),
}


class MaxDepthError(ValueError):
    """Raised when a value is nested more than `MAX_DEPTH` levels deep. The input may still be valid JSON."""


def parse_json(text: str) -> Any:
    """Parse a JSON string, normalizing whole-number floats such as 1.0 to integers.

    Raises ValueError for invalid JSON, including NaN, infinite numbers and unpaired surrogate escapes.
    """
    with suppress(RecursionError):
        value = json.loads(
            text, parse_float=_parse_number, parse_constant=_parse_number
        )
        if _nesting_depth(value) <= MAX_DEPTH and to_canonical_json(value).encode():
            return value
    raise MaxDepthError(f"nested more than {MAX_DEPTH} levels deep")


def to_canonical_json(value: Any) -> str:
    """Serialize a value to compact JSON with sorted keys and minimal escaping."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def check_schema_supported(schema: Mapping | bool) -> None:
    """Raise ValueError if a JSON Schema uses keywords or types that `iter_violations` does not support."""
    if isinstance(schema, bool):
        return
    if unsupported := (schema.keys() - _SUPPORTED_KEYWORDS) | (
        set(_get_type_names(schema)) - _PYTHON_TYPES.keys()
    ):
        raise ValueError(f"unsupported in a schema: {sorted(unsupported)}")
    for subschema in (
        *schema.get("properties", {}).values(),
        schema.get("items"),
        schema.get("additionalProperties"),
    ):
        check_schema_supported(subschema or True)


def iter_violations(
    value: Any, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Validate a parsed value against a JSON Schema, yielding a message with the path and reason for each violation."""
    if isinstance(schema, bool):
        yield from () if schema else (f"{path} is not allowed",)
        return
    if not any(type(value) in _PYTHON_TYPES[name] for name in _get_type_names(schema)):
        yield f"{path} has the wrong type"
        return
    if "enum" in schema and to_canonical_json(value) not in (
        to_canonical_json(parse_json(to_canonical_json(option)))
        for option in schema["enum"]
    ):
        yield f"{path} is none of the listed values"
    if bounds := _BOUND_KEYWORDS.get(type(value)):
        size = len(value) if isinstance(value, str | list) else value
        if (
            not schema.get(bounds[0], -math.inf)
            <= size
            <= schema.get(bounds[1], math.inf)
        ):
            yield f"{path} is out of bounds"
    if isinstance(value, dict):
        yield from (
            f"{path}.{name} is missing"
            for name in schema.get("required", ())
            if name not in value
        )
        for name in sorted(value):
            subschema = schema.get("properties", {}).get(
                name, schema.get("additionalProperties", True)
            )
            yield from iter_violations(value[name], subschema, f"{path}.{name}")
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _get_type_names(schema: Mapping) -> list[str]:
    names = schema.get("type", list(_PYTHON_TYPES))
    return [names] if isinstance(names, str) else names


def _parse_number(text: str) -> int | float:
    value = float(text)
    if not math.isfinite(value):
        raise ValueError(f"{text} is not a finite number")
    return int(value) if value.is_integer() and abs(value) < 2**53 else value


def _nesting_depth(value: Any) -> int:
    children = (
        value.values()
        if isinstance(value, dict)
        else value if isinstance(value, list) else ()
    )
    return 1 + max(map(_nesting_depth, children), default=0)
