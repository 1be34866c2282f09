"""Access to JSON feed text with Spark's JSON and variant expressions.

Feed fields that hold lists may arrive as a JSON list or as a string holding
the list's JSON text. Read as a string column both become the same JSON text,
which the variant functions then parse; any failure gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.text import delete_lone_surrogates
from hirescope.schemas import FEED_FIELDS, FEED_SCHEMA

# A kept field's key, and its value where that is a number with a fraction or an exponent.
_DECIMAL_FIELD = (
    rf'("(?:{"|".join(FEED_FIELDS)})"\s*:\s*)'
    r"(-?(?:0|[1-9]\d*)(?:\.\d+(?:[eE][+-]?\d+)?|[eE][+-]?\d+))"
)
# Stands before such a number while it is held as text; Unicode keeps this code point out of all texts.
_MARK = "\ufdd0"


def _variant(json_text: Column) -> Column:
    return F.try_parse_json(delete_lone_surrogates(json_text))


def _string_at(json_text: Column, path: str) -> Column:
    """The string found at ``path``; NULL when missing or not a JSON string."""
    node = F.try_variant_get(_variant(json_text), path, "variant")
    return F.when(
        F.schema_of_variant(node) == F.lit("STRING"), F.try_variant_get(node, "$", "string")
    )


def _is_single_value(json_text: Column, opening: str) -> Column:
    """True when the text is exactly one JSON value and begins with ``opening``.

    Spark's parser stops after the first complete value and ignores what
    follows, so the text is parsed as the first element of a list that ends
    with a 0. Anything else after the value breaks the list, closes it before
    the 0, or pushes the 0 further back. The first character tells an object
    from a list, without a schema of the whole value.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit(",0]")))
    end, more = (F.try_variant_get(wrapped, f"$[{i}]", "variant") for i in (1, 2))
    opens = F.ltrim(json_text, F.lit(" \t\r\n")).startswith(opening)
    return F.coalesce(opens & end.isNotNull() & more.isNull(), F.lit(False))


def is_json_object(json_text: Column) -> Column:
    """True when the text parses as one complete JSON object and nothing else."""
    return _is_single_value(json_text, "{")


def is_json_array(json_text: Column) -> Column:
    """True when the text parses as one complete JSON array and nothing else."""
    return _is_single_value(json_text, "[")


def object_elements(json_text: Column) -> Column:
    """For each element of a text that is one complete JSON array, whether it is an object; else NULL."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), json_text, F.lit(",0]")))
    elements, end, more = (
        F.try_variant_get(wrapped, path, kind)
        for path, kind in [("$[0]", "array<variant>"), ("$[1]", "variant"), ("$[2]", "variant")]
    )
    is_object = lambda x: F.coalesce(F.schema_of_variant(x).startswith("OBJECT"), F.lit(False))
    return F.when(end.isNotNull() & more.isNull(), F.transform(elements, is_object))


def hold_decimals(json_text: Column) -> Column:
    """Hold kept fields' numbers with a fraction or an exponent as marked text.

    Spark reads such numbers as doubles, so as text ``1.50`` would become
    ``1.5``. A key inside a string has escaped quotes and is left alone.
    ``read_field`` gives the numbers back.
    """
    return F.regexp_replace(json_text, _DECIMAL_FIELD, f'$1"{_MARK}$2"')


def read_field(value: Column) -> Column:
    """A field's text with the numbers that ``hold_decimals`` marked, in lists and objects too."""
    held = rf'"?{_MARK}([-+.0-9eE]+)"?'
    return F.when(F.contains(value, F.lit(_MARK)), F.regexp_replace(value, held, "$1")).otherwise(value)


def feed_fields(json_text: Column) -> Column:
    """Struct of the 18 kept feed fields, each as text to be read with ``read_field``.

    Strings come out verbatim, numbers and booleans as their JSON text, lists
    and objects as JSON text; absent keys and JSON null give NULL.
    """
    return F.from_json(json_text, FEED_SCHEMA)


def feed_skills(json_text: Column) -> Column:
    """``ai_key_skills`` as an array; NULL unless the field itself is a JSON list.

    Read apart from the other fields: as text, a list and a string that holds
    a list's JSON text look the same.
    """
    return F.transform(F.from_json(json_text, "ai_key_skills array<string>")["ai_key_skills"], read_field)


def _of_list(list_text: Column, path: str) -> Column:
    """The string at ``path`` of a text that is one complete JSON list, else NULL."""
    return F.when(is_json_array(delete_lone_surrogates(list_text)), _string_at(list_text, path))


def first_city(locations_text: Column) -> Column:
    """``address.addressLocality`` of the first listed location, else NULL."""
    return _of_list(locations_text, "$[0].address.addressLocality")


def first_string_element(list_text: Column) -> Column:
    """The first element of a JSON list when it is a string, else NULL."""
    return _of_list(list_text, "$[0]")


def object_message(json_text: Column) -> Column:
    """The string under the top-level key ``message`` of a JSON object, else NULL."""
    return F.when(is_json_object(json_text), _string_at(json_text, "$.message"))
