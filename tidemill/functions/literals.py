"""Python dict literals stored as text, parsed as variants.

The cells look like ``{'segments': {...}, 'overall': {...}}``. Before parsing,
the whole words ``nan`` (any letter case) and ``None`` become ``null``, ``True``
becomes ``1`` and ``False`` becomes ``0``; words that merely contain them, such
as ``resonance``, are untouched. Single quotes are accepted. A text counts as a
dict only if nothing follows the dict. A comma may follow the last entry, and of
repeated keys the last one counts, if the session accepts them (see ``payloads``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBERS = "map<string,double>"

#: A quoted text, or a comma between the last entry of a dict or list and its end.
_QUOTED_OR_LAST_COMMA = (
    r"""('[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")|(?<![{\[,]\s{0,9}),(?=\s*[}\]])"""
)


def normalize_dict_literal(text: Column) -> Column:
    """Rewrite Python tokens as JSON tokens."""
    out = F.regexp_replace(text, r"(?i)\bnan\b", "null")
    out = F.regexp_replace(out, r"\bNone\b", "null")
    out = F.regexp_replace(out, r"\bTrue\b", "1")
    out = F.regexp_replace(out, r"\bFalse\b", "0")
    return F.regexp_replace(out, _QUOTED_OR_LAST_COMMA, "$1")


def parse_dict_cell(text: Column) -> Column:
    """Variant array of the text's value and the word ``end``; anything else holds no single value.

    The JSON reader stops at the end of the first value. With a last element
    after the text, whatever else follows the value shows.
    """
    return F.from_json(F.concat(F.lit("["), normalize_dict_literal(text), F.lit(", 'end']")), "array<variant>")


def dict_of(parsed: Column) -> Column:
    """The parsed dict as a variant; NULL for text that is not one dict."""
    whole = (F.size(parsed) == 2) & (F.try_variant_get(F.get(parsed, F.lit(1)), "$", "string") == "end")
    value = F.get(parsed, F.lit(0))
    return F.when(whole & F.try_variant_get(value, "$", "map<string,variant>").isNotNull(), value)


def numbers_at(found: Column, key: str) -> Column:
    """The dict under ``key`` with its values as doubles; a value that is no number is NULL."""
    return F.try_variant_get(found, f"$.{key}", NUMBERS)


def number_dicts_at(found: Column, key: str) -> Column:
    """The dict of dicts under ``key``; an entry that is not itself a dict is NULL."""
    return F.try_variant_get(found, f"$.{key}", f"map<string,{NUMBERS}>")


def map_key_count(m: Column) -> Column:
    """Number of keys of a map; NULL for a NULL map."""
    return F.when(m.isNotNull(), F.size(m)).cast("int")
