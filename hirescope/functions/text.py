"""Text cleaning and key derivation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON escapes of UTF-16 surrogates. The first alternative matches what must
# be kept (an escaped backslash, or a valid high-low surrogate pair) and is
# put back through $1; a lone surrogate escape matches the second alternative
# only, so it is replaced by nothing.
_LONE_SURROGATE = (
    r"(\\\\|\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})"
    r"|\\u[dD][89a-fA-F][0-9a-fA-F]{2}"
)


def delete_lone_surrogates(json_text: Column) -> Column:
    """Delete escaped lone surrogates (which UTF-8 cannot encode) from JSON text.

    Valid surrogate pairs, an escaped backslash followed by ``u`` and all other
    characters are kept; bytes that are not UTF-8 become U+FFFD. Applying it twice
    equals applying it once. The regular expression costs more than parsing the
    text, so only texts that it can change are searched.
    """
    escaped = F.contains(json_text, F.lit(r"\ud")) | F.contains(json_text, F.lit(r"\uD"))
    return F.when(
        escaped | ~F.is_valid_utf8(json_text), F.regexp_replace(json_text, _LONE_SURROGATE, "$1")
    ).otherwise(json_text)


def stable_key(*parts: Column) -> Column:
    """A deterministic 32-hex-digit key of the given parts.

    The parts are serialised with ``to_json`` so that no separator can make two
    different tuples collide; 128 bits keep accidental collisions negligible at
    hundreds of billions of rows.
    """
    fields = [p.alias(f"k{i}") for i, p in enumerate(parts)]
    return F.substring(F.sha2(F.to_json(F.struct(*fields)), 256), 1, 32)
