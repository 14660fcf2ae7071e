"""Question-text normalisation as Spark Column expressions.

``normalize_text`` applies nine steps in a fixed order: fold case, spell out
symbols, drop the ``[math]`` marker, shorten grouped and plain round numbers,
expand whole-token contractions, expand leftover contraction suffixes, strip
markup and turn every non-word character into a space. Runs of spaces left by
the last step are kept, since word counts depend on them.

All steps are built-in expressions, so they stay inside whole-stage code
generation (the array lambdas of the contraction step are interpreted, but
still run in the JVM).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pairsim.functions.markup import strip_markup
from pairsim.functions.vocab import (
    CONTRACTIONS,
    GROUPED_NUMBERS,
    MISSING_MARKERS,
    PLAIN_NUMBERS,
    SUFFIXES,
    SYMBOL_WORDS,
)

# White space as Python's str.split() and str.strip() see it. Java's \s and
# Spark's trim() differ from it (trim leaves tabs).
WS = r"[\t-\r\x1c-\x1f\x85\p{Z}]"
# The same characters one by one.
BLANKS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
# A character that is not a word character in Python's Unicode sense; a space, which stays as it is, isn't matched.
NONWORD = r"[^\p{L}\p{N}_ ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (Python's definition)."""
    return F.btrim(text, F.lit(BLANKS))


def ws_tokens(text: Column) -> Column:
    """Tokens split on white-space runs, without empty pieces, order kept."""
    return F.filter(F.split(text, f"{WS}+"), lambda t: t != "")


def fold_case(text: Column) -> Column:
    return strip_ws(F.lower(text.cast("string")))


def spell_symbols(text: Column) -> Column:
    for sym, word in SYMBOL_WORDS:
        text = F.replace(text, F.lit(sym), F.lit(word))
    return text


def drop_math_marker(text: Column) -> Column:
    return F.replace(text, F.lit("[math]"), F.lit(""))


def shorten_grouped_numbers(text: Column) -> Column:
    for grouped, short in GROUPED_NUMBERS:
        text = F.replace(text, F.lit(grouped), F.lit(short))
    return text


def shorten_plain_numbers(text: Column) -> Column:
    short = text
    for pattern, with_unit in PLAIN_NUMBERS:
        short = F.regexp_replace(short, pattern, with_unit)
    # Few texts hold a round number, and finding none takes a pattern far longer than a search.
    return F.when(F.contains(text, F.lit("000")), short).otherwise(text)


def _contraction_map() -> Column:
    keys = list(CONTRACTIONS)
    return F.map_from_arrays(
        F.array(*[F.lit(k) for k in keys]),
        F.array(*[F.lit(CONTRACTIONS[k]) for k in keys]),
    )


def expand_contractions(text: Column) -> Column:
    """Replace whole tokens found in the dictionary; rejoin with single spaces."""
    table = _contraction_map()
    # Every contraction has an apostrophe, and looking up a token compares it with all of them.
    expand = lambda t: F.when(F.contains(t, F.lit("'")), F.coalesce(F.try_element_at(table, t), t)).otherwise(t)
    expanded = F.transform(ws_tokens(text), expand)
    # Other texts only get single spaces where they lack them.
    single = F.trim(F.regexp_replace(text, f"{WS}{{2,}}|[{WS}&&[^ ]]", " "))
    return F.when(F.contains(text, F.lit("'")), F.array_join(expanded, " ")).otherwise(single)


def expand_suffixes(text: Column) -> Column:
    for suffix, word in SUFFIXES:
        text = F.replace(text, F.lit(suffix), F.lit(word))
    return text


def strip_punctuation(text: Column) -> Column:
    """Each non-word character becomes one space; then trim the ends."""
    return F.trim(F.regexp_replace(text, NONWORD, " "))


def computed_once(text: Column, step: Callable[[Column], Column]) -> Column:
    """``step(text)``, with ``text`` computed once however often the step reads it.

    Spark sees to that by itself, but not where the text comes from an array lambda.
    """
    return F.get(F.transform(F.array(text), step), F.lit(0))


def normalize_text(text: Column | str) -> Column:
    """Normalise one question text; NULL stays NULL."""
    t = fold_case(_col(text))
    t = spell_symbols(t)
    t = drop_math_marker(t)
    t = shorten_grouped_numbers(t)
    t = shorten_plain_numbers(t)
    t = expand_contractions(t)
    t = expand_suffixes(t)
    t = computed_once(t, strip_markup)
    # Every step gives NULL for NULL. A condition around them all would have Spark repeat
    # the first steps wherever a later one reads its text more than once.
    return strip_punctuation(t)


def is_missing_text(text: Column | str) -> Column:
    """True when a text is NULL, empty or a missing-value marker (exact match)."""
    c = _col(text)
    return c.isNull() | (c == "") | c.isin(*MISSING_MARKERS)


def marker_to_null(text: Column | str) -> Column:
    """The text, or NULL when it is empty or a missing-value marker."""
    c = _col(text)
    return F.when(is_missing_text(c), F.lit(None).cast("string")).otherwise(c)
