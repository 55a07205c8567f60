"""Strictly typed access to the top-level keys of JSON documents.

Fields are parsed as strings, which works for any value, and cast afterwards. A document's validity
therefore never depends on the requested fields, and an invalid field does not affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform,
    when,
)

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Every string and key is prefixed before parsing. This distinguishes "5" from 5 once both are read
# as strings, and prevents document keys from colliding with the unprefixed wrapper keys.
_JSON_STRING_PATTERN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+")'
_STRING_PREFIX = "s"

# SQL templates that cast the field ``{0}`` to each column type, or return null. Integer types
# accept only integer literals, so 4.0 and 1e3 are rejected.
_CAST_TEMPLATES = {
    "string": f"if(startswith({{0}}, '{_STRING_PREFIX}'), substr({{0}}, 2), NULL)",
    "int": "if({0} RLIKE '^-?[0-9]+$', try_cast({0} AS int), NULL)",
    "bigint": "if({0} RLIKE '^-?[0-9]+$', try_cast({0} AS bigint), NULL)",
    "double": "if(abs(try_cast({0} AS double)) < double('inf'), try_cast({0} AS double), NULL)",
}


def parse_object(text: Column | str, keys: Sequence[str]) -> Column:
    """Parse the given keys into a struct for :func:`extract_typed_value`.

    Returns null unless the text is exactly one JSON object. Other keys are checked for syntax and
    skipped. ``from_json`` ignores trailing content, so the text is wrapped in an array where it
    must be followed directly by a sentinel.
    """

    def build_schema(prefix: str) -> str:
        return (
            "struct<"
            + "".join(f"`{prefix}{key}`: string, " for key in keys)
            + "_end: boolean>"
        )

    prefixed_json = regexp_replace(text, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')
    wrapped_json = concat(lit('{"items":['), prefixed_json, lit(',{"_end":true}]}'))
    parsed = from_json(
        wrapped_json,
        f"items array<{build_schema(_STRING_PREFIX)}>, corrupt string",
        _STRICT_JSON,
    )

    def unwrap_document(wrapper: Column) -> Column:
        items = wrapper["items"]
        is_valid = (
            wrapper["corrupt"].isNull() & (size(items) == 2) & get(items, 1)["_end"]
        )
        return when(is_valid, get(items, 0).cast(build_schema("")))

    # Bind the parsed value to a lambda variable so that its four references share one parse.
    return get(transform(array(parsed), unwrap_document), 0)


def extract_typed_value(field: str, column_type: str) -> Column:
    """Cast a field of a parsed object to ``column_type``; null if its JSON type does not match."""
    return expr(_CAST_TEMPLATES[column_type].format(field))


def is_absent(field: str) -> Column:
    """Check whether a field of a parsed object is missing or JSON null."""
    return col(field).isNull()
