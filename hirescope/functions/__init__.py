"""Column expressions shared by the operators.

Every function here returns a ``Column`` built from Spark's own expressions,
so it runs inside whole-stage code generation with no Python per row.
"""

from hirescope.functions.casts import (
    month_start,
    parse_bigint,
    parse_boolean,
    parse_timestamp,
    week_start,
)
from hirescope.functions.json_fields import (
    feed_fields,
    first_city,
    first_string_element,
    is_json_array,
    is_json_object,
    object_message,
)
from hirescope.functions.text import delete_lone_surrogates, stable_key

__all__ = [
    "delete_lone_surrogates",
    "feed_fields",
    "first_city",
    "first_string_element",
    "is_json_array",
    "is_json_object",
    "month_start",
    "object_message",
    "parse_bigint",
    "parse_boolean",
    "parse_timestamp",
    "stable_key",
    "week_start",
]
