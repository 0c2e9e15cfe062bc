"""Strict parsing of JSON with an unknown schema, independent of Spark session configuration.

Spark's variant type rejects objects with duplicate keys unless a session setting allows them. Parsing every
member as a string accepts them, but cannot distinguish the string "[1]" from the array [1]. Documents are
therefore preprocessed with ``mark_string_values``. In this module, a *value* is null, a marked string, or
the JSON text of any other type.

Numbers and strings may have any length. Spark's parser is limited to 1,000 levels of nesting and keys of
50,000 characters, so text that exceeds either limit is treated as invalid.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructType

from leadmill.functions.sql import case_when, literal, struct
from leadmill.functions.text import extract, is_not_blank, replace_all

_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    f"'maxNumLen', '{_UNLIMITED}', 'maxStringLen', '{_UNLIMITED}')"
)
_JSON_WHITESPACE = literal(" \t\r\n")
_STRING_AND_DELIMITER = r'"((?:[^"\\]++|\\.)*+")(?=\s*+([,\]}])?+)'


def is_valid_json(text: str) -> str:
    """Check whether the text is exactly one valid JSON value. The result is never null.

    Spark stops parsing after the first value and ignores trailing content. To detect that, the text is
    wrapped in an array with its own hash as a sentinel, which must parse as the second and last element.
    """
    sentinel = f"string(xxhash64({text}))"
    parsed_array = f"from_json(concat('[', {text}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return f"coalesce(slice({parsed_array}, 2, 2) = array({sentinel}), false)"


def is_json_object(text: str) -> str:
    """Check whether valid JSON text is an object."""
    return f"startswith(trim(LEADING {_JSON_WHITESPACE} FROM {text}), '{{')"


def object_status(text: str) -> str:
    """Classify text expected to be a JSON object as ``missing``, ``corrupt``, ``not_object`` or ``ok``."""
    return case_when(
        [
            (f"NOT {is_not_blank(text)}", "'missing'"),
            (f"NOT {is_valid_json(text)}", "'corrupt'"),
            (f"NOT {is_json_object(text)}", "'not_object'"),
        ],
        otherwise="'ok'",
    )


def mark_string_values(text: str) -> str:
    """Convert a valid JSON object to a value by prefixing each non-key string with the delimiter that follows it.

    The marker is unambiguous because no other JSON value can start with a comma or a closing bracket.
    """
    return replace_all(
        f"trim(LEADING {_JSON_WHITESPACE} FROM {text})", _STRING_AND_DELIMITER, '"$2$1'
    )


def _parse_container(value: str, open_bracket: str, layout: str) -> str:
    return f"from_json(if(startswith({value}, '{open_bracket}'), {value}, NULL), '{layout}', {_STRICT_JSON_OPTIONS})"


def parse_object_as_map(value: str) -> str:
    """Parse an object into a map of values, preserving all keys in source order. Other types yield null."""
    return _parse_container(value, "{", "map<string, string>")


def parse_object_as_struct(value: str, *field_names: str) -> str:
    """Parse the named fields of an object into a struct of values. Other types yield null.

    For duplicate keys, the last value is used.
    """
    return _parse_container(
        value, "{", f"struct<{', '.join(f'{name}: string' for name in field_names)}>"
    )


def elements(value: str) -> str:
    """Parse a JSON array into an array of values. Other types yield null."""
    return _parse_container(value, "[", "array<string>")


def string_value(value: str) -> str:
    """Return the text of a marked string without its marker. Other types yield null."""
    return f"if(left({value}, 1) IN (',', ']', '}}'), substr({value}, 2), NULL)"


def parse_integer_text(value: str) -> str:
    """Return a JSON integer or digit string as text, so 9 and "9" are equivalent. Other values yield null."""
    return extract(value, r"^(?:[,\]}](?!-))?(-?[0-9]+)\z")


def parse_with_shape(value: str, schema: DataType) -> str:
    """Parse a value into nested structs and arrays of strings following ``schema``. Type mismatches yield null."""
    if isinstance(schema, ArrayType):
        return f"transform({elements(value)}, element -> {parse_with_shape('element', schema.elementType)})"
    if isinstance(schema, StructType):
        parsed = struct(
            **{
                field.name: parse_with_shape(f"object.{field.name}", field.dataType)
                for field in schema
            }
        )
        return f"transform(array({parse_object_as_struct(value, *schema.names)}), object -> if(object IS NULL, NULL, {parsed}))[0]"
    return string_value(value)
