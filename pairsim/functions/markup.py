"""Visible text of HTML as a Column expression.

Comments, script and style elements and tags are removed with regular
expressions, then character references are decoded in one left-to-right pass,
so ``&amp;lt;`` becomes ``&lt;`` and is not decoded again. Everything runs in
the JVM; no Python is involved per row.

Each pattern reads a text once from left to right, whatever it holds. Where something
opens that never closes, the pattern takes all that is left as a group and puts it
back, instead of looking for the same end again at every later opening.
"""

from __future__ import annotations

import html.entities
import json
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT = r"(?s)<!--.*?-->|(<!--.*+\z)"
SCRIPT_OR_STYLE = r"(?is)<(?:script\b[^>]*+>.*?</script|style\b[^>]*+>.*?</style)\s*+>|(<(?:script|style)\b.*+\z)"
# What is left after a script that never closes can still hold whole styles, and the other way round.
SCRIPT = r"(?is)<script\b[^>]*+>.*?</script\s*+>|(<script\b.*+\z)"
STYLE = r"(?is)<style\b[^>]*+>.*?</style\s*+>|(<style\b.*+\z)"
# A tag starts with "<" or "</" followed by an ASCII letter and ends at the
# next ">". "1 < 2 and 3 > 2" therefore survives.
TAG = r"</?[A-Za-z][^>]*+>|(</?[A-Za-z][^>]*+\z)"
# Pieces of a text: a character reference, a run without "&", or a lone "&".
# Every character of the input belongs to exactly one piece.
PIECES = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);|[^&]+|&"

REPLACEMENT_CHAR = "�"


@lru_cache(maxsize=1)
def _references_json() -> str:
    """HTML5 named references that end in ';', from the Python standard library."""
    return json.dumps({name: text for name, text in html.entities.html5.items() if name.endswith(";")})


def _reference_map() -> Column:
    # One string literal, which the optimiser folds into one map.
    return F.from_json(F.lit(_references_json()), "map<string,string>")


def _code_point_char(cp: Column) -> Column:
    """The character with code point ``cp``; invalid code points give U+FFFD."""
    valid = (
        cp.isNotNull()
        & (cp > 0)
        & (cp <= 0x10FFFF)
        & ~cp.between(0xD800, 0xDFFF)
    )
    char = F.decode(F.unhex(F.lpad(F.hex(cp), 8, "0")), "UTF-32")
    return F.when(valid, char).otherwise(F.lit(REPLACEMENT_CHAR))


def decode_references(text: Column) -> Column:
    """Decode named and numeric character references ending in ';'."""
    refs = _reference_map()

    def decode_piece(p: Column) -> Column:
        body = F.substring(p, 2, F.length(p) - 2)  # without '&' and ';'
        # More digits than the largest code point has make a reference invalid, and none too long to convert.
        digits = lambda start: F.ltrim(F.substr(body, F.lit(start)), F.lit("0"))
        hex_cp = F.when(F.length(digits(3)) <= 6, F.conv(digits(3), 16, 10).try_cast("long"))
        dec_cp = F.when(F.length(digits(2)) <= 7, digits(2).try_cast("long"))
        return (
            F.when(~p.startswith("&") | (F.length(p) < 3), p)
            .when(p.startswith("&#x") | p.startswith("&#X"), _code_point_char(hex_cp))
            .when(p.startswith("&#"), _code_point_char(dec_cp))
            .otherwise(F.coalesce(F.try_element_at(refs, F.concat(body, F.lit(";"))), p))
        )

    pieces = F.regexp_extract_all(text, F.lit(PIECES), 0)
    decoded = F.array_join(F.transform(pieces, decode_piece), "")
    # Skip the array work for the common text without any '&'.
    return F.when(F.instr(text, "&") > 0, decoded).otherwise(text)


def strip_markup(text: Column) -> Column:
    """Visible text: drop comments, script/style blocks and tags, decode references.

    No separator is added where a tag is removed, and white space is kept.
    """
    t = text
    for pattern in (COMMENT, SCRIPT_OR_STYLE, SCRIPT, STYLE, TAG):
        t = F.regexp_replace(t, pattern, "$1")
    return decode_references(F.when(F.instr(text, "<") > 0, t).otherwise(text))
