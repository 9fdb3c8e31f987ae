"""Strict parsing of JSON documents stored in a string column."""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

# Disable the non-standard JSON syntax that Spark's parser accepts by default.
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}
_STRING_BODY = r'(?:[^"\\]++|\\.)*+'

# Generated randomly on each run so that it cannot collide with document content.
_SENTINEL = f"t{uuid.uuid4().hex}"

# Spark parses these numbers as doubles, which would lose precision or change their formatting.
_INEXACT_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0"
_ENDS_VALUE = r"(?=\s*+(?:[,\]}]|\z))"
_MAY_CONTAIN_INEXACT = rf"[:,\[]\s*+(?:{_INEXACT_NUMBER}){_ENDS_VALUE}"


def parse_json_strict(text: Column, ddl: str) -> Column:
    """Parse the text as type `ddl`; return null unless it is exactly one valid value of that type.

    The type may contain arrays, structs and strings. Non-string values read as strings are
    returned as JSON text, with every number keeping its original formatting.
    """
    data_type = DataType.fromDDL(ddl)
    lossless = _evaluate_once(
        _parse_with_sentinel(_quote_numbers(text), data_type),
        lambda v: _unquote(v, data_type),
    )
    return when(text.rlike(_MAY_CONTAIN_INEXACT), lossless).otherwise(
        _parse_with_sentinel(text, data_type)
    )


def _parse_with_sentinel(text: Column, data_type: DataType) -> Column:
    """Parse JSON, using a sentinel to reject malformed values and trailing content.

    `from_json` ignores anything after the first value and may return partial results for malformed
    input. The text is therefore parsed as the first element of an array, followed by a sentinel
    that no input can contain. The sentinel comes second only if the text is exactly one valid value.
    """
    sentinel_json = json.dumps(_sentinel_value(data_type), separators=(",", ":"))
    envelope = from_json(
        concat(lit(f'{{"{_SENTINEL}":['), text, lit(f",{sentinel_json}]}}")),
        StructType().add(_SENTINEL, ArrayType(data_type)).add("fault", "string"),
        _STRICT_OPTIONS,
    )

    def extract_value(parsed: Column) -> Column:
        has_sentinel = to_json(F.slice(parsed[_SENTINEL], 2, 2)) == f"[{sentinel_json}]"
        return when(parsed["fault"].isNull() & has_sentinel, get(parsed[_SENTINEL], 0))

    return _evaluate_once(envelope, extract_value)


def _sentinel_value(data_type: DataType) -> object:
    if isinstance(data_type, ArrayType):
        return [_sentinel_value(data_type.elementType)]
    if isinstance(data_type, StructType):
        return {data_type[0].name: _sentinel_value(data_type[0].dataType)}
    return _SENTINEL


def _quote_numbers(text: Column) -> Column:
    """Convert each inexact number in the document to a string delimited by sentinels."""
    string_or_number = (
        rf'("{_STRING_BODY}"?)|(?<![\w.+-])({_INEXACT_NUMBER}){_ENDS_VALUE}'
    )
    marked = regexp_replace(text, string_or_number, f'$1"{_SENTINEL}<$2>{_SENTINEL}"')
    return replace(marked, lit(f'"{_SENTINEL}<>{_SENTINEL}"'))


def _unquote(value: Column, data_type: DataType) -> Column:
    """Recursively strip the quotes and sentinels added by `_quote_numbers` from a parsed value."""
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _unquote(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = (
            _unquote(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    return regexp_replace(value, f'"?{_SENTINEL}<|>{_SENTINEL}"?', "")


def is_json_object(text: Column) -> Column:
    """Return whether the text is a single valid JSON object; false for null input."""
    return text.rlike(r"^\s*\{") & parse_json_strict(text, "string").isNotNull()


def objects_only(
    elements: Column, text: Column, parse: Callable[[Column], Column]
) -> Column:
    """Null out everything except JSON objects in `elements`, the result of `parse(text)`.

    The string "{}" and the object {} are indistinguishable once read as text. The rare document
    containing a string that starts with a brace is reparsed with those braces masked.
    """
    may_be_ambiguous = text.contains('"{') | text.contains("\\u007")
    masked = regexp_replace(text, r'"(\{|\\u007[bB])', '"_')
    type_probes = when(may_be_ambiguous, parse(masked)).otherwise(elements)
    return zip_with(
        elements, type_probes, lambda value, probe: when(probe.startswith("{"), value)
    )


def array_objects(text: Column) -> Column:
    """Return the objects in a JSON array as compact JSON strings, or null if not a valid array."""

    def parse(document: Column) -> Column:
        return parse_json_strict(document, "array<string>")

    return array_compact(
        _evaluate_once(
            parse(text), lambda elements: objects_only(elements, text, parse)
        )
    )


def json_skeleton(compact_json: Column) -> Column:
    """Empty the string values and truncate the numbers, leaving only keys and value types."""
    key_pattern = f'("{_STRING_BODY}":)'
    string_pattern = f'("){_STRING_BODY}(")'
    return regexp_replace(
        compact_json, rf"{key_pattern}|{string_pattern}|(\d)[\d.eE+-]*+", "$1$2$3$4"
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often `func` references it."""
    return transform(array(value), func)[0]
