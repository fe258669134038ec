"""Type-aware parsing of JSON values. A type mismatch returns null instead of raising an error.

For a string field, ``from_json`` accepts any value and returns its text, so 1.5 and "1.5" are indistinguishable.
Preprocess the document with ``prefix_string_values``, then apply the other functions here to the parsed values.

The variant type also preserves JSON types, but Spark 4.1 decodes variant strings with the JVM's default charset,
which corrupts accented names on machines without a UTF-8 locale.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlake.functions import ColumnOrName

_STRING_PREFIX = "_"
_PLAIN_DECIMAL = r"[+-]?[0-9]+(\.[0-9]+)?"

# Anchored at the end of the previous match. Group 1 captures everything through the opening quote of the next
# non-key string, and group 2 captures the rest of that string.
_STRING_REST = r'(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|"{_STRING_REST}\s*+:)*+")({_STRING_REST})'


def prefix_string_values(document: ColumnOrName) -> Column:
    """Prefix every string value with a marker that no other JSON type starts with. Malformed JSON stays malformed."""
    return F.regexp_replace(document, _NEXT_STRING_VALUE, f"$1{_STRING_PREFIX}$2")


def json_type(value: Column) -> Column:
    """Return the JSON type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    return (
        F.when(value.isNull(), "null")
        .when(value.startswith(_STRING_PREFIX), "string")
        .when(value.isin("true", "false"), "boolean")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("number")
    )


def as_text(value: Column) -> Column:
    """Return a JSON string without its prefix, or a JSON integer as text. Other values become null."""
    return F.when(value.startswith(_STRING_PREFIX), F.substr(value, F.lit(2))).when(
        value.rlike(r"\A-?[0-9]+\z"), value
    )


def as_double(value: Column) -> Column:
    """Cast a JSON number or a plain decimal string such as "-1.5" to double. Other values become null."""
    decimal_str = F.when(
        value.rlike(rf"\A{_STRING_PREFIX}{_PLAIN_DECIMAL}\z"), F.substr(value, F.lit(2))
    )
    return (
        F.when(value.startswith(_STRING_PREFIX), decimal_str)
        .otherwise(value)
        .try_cast("double")
    )
