import random
import re
import time

import pytest
from pyspark.sql import functions as F

from pairsim.functions.markup import strip_markup
from pairsim.functions.text import (
    drop_math_marker,
    expand_contractions,
    expand_suffixes,
    fold_case,
    is_missing_text,
    normalize_text,
    shorten_grouped_numbers,
    shorten_plain_numbers,
    spell_symbols,
    strip_punctuation,
)

STEPS = (
    fold_case,
    spell_symbols,
    drop_math_marker,
    shorten_grouped_numbers,
    shorten_plain_numbers,
    expand_contractions,
    expand_suffixes,
    strip_markup,
    strip_punctuation,
)

NORMALISED = [
    ("What's 50% of $2000?", "what is 50 percent of dollar 2k"),
    ("I can't pay ₹1,000,000 or €5,000", "i can not pay rupee 1m or euro 5 000"),
    ("<b>Why</b> [math]x^2[/math] &amp; me@home", "why x 2  math    me at home"),
    ("Hello, world!", "hello  world"),
    ("I can't.", "i ca not"),
    ("won't?", "wo not"),
    ("It’s", "it s"),
    ("dog's", "dog s"),
    ("10001 in 2000", "1k1 in 2k"),
    ("3000000000", "3b"),
    ("5%off", "5 percentoff"),
    ("Café_au-lait", "café_au lait"),
    ("is 1 < 2 and 3 > 2", "is 1   2 and 3   2"),
    ("???", ""),
    ("\tTabs and  spaces\n", "tabs and spaces"),
    ("they're here, y'all", "they are here  you all"),
    ("ΣΊΣΥΦΟΣ", "σίσυφος"),
]


def test_normalisation_cases(spark):
    df = spark.createDataFrame(NORMALISED, "raw string, want string")
    got = df.select("want", normalize_text("raw").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_null_stays_null_and_output_alphabet(spark, tables):
    pairs = spark.read.parquet(f"{tables}/question_pairs.parquet")
    out = pairs.select(F.col("question1").alias("raw"), normalize_text("question1").alias("norm"))
    assert out.where(F.col("raw").isNull() & F.col("norm").isNotNull()).count() == 0
    bad = out.where(~F.col("norm").rlike(r"^[\p{L}\p{N}_ ]*$")).count()
    assert bad == 0
    assert out.where(F.col("norm") != F.lower("norm")).count() == 0


def test_each_step_runs_once(spark):
    words = [F.lit("What's the best way to learn"), F.col("id").cast("string"), F.lit("new things in a year, and why?")]
    # Spark leaves out a condition on NULL where a column has none.
    text = F.when(F.col("id") > 0, F.concat_ws(" ", *words))
    rows = spark.range(0, 150_000, 1, 4).select(text.alias("t")).persist()
    rows.count()

    def seconds(column):
        best = float("inf")
        for _ in range(3):
            start = time.monotonic()
            rows.select(column).write.format("noop").mode("overwrite").save()
            best = min(best, time.monotonic() - start)
        return best

    steps = F.col("t")
    for step in STEPS:
        steps = step(steps)
    assert seconds(normalize_text("t")) < 2 * seconds(steps)
    rows.unpersist()


@pytest.mark.parametrize(
    "html, text",
    [
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("plain text", "plain text"),
        ("<p>a<b>b</b></p>c", "abc"),
        ("x<!-- note -->y", "xy"),
        ("<script>var t='<p>';</script>ok<style>p{}</style>", "ok"),
        ("&amp;lt; &lt;b&gt; &#65;&#x42; &eacute;", "&lt; <b> AB é"),
        ("a & b &unknown; c", "a & b &unknown; c"),
        ("&#xFFFFFFFFFFFFFFFFFFFF; &#99999999999999999999999; &#x110000; &#0;", "� � � �"),
        ("&#x0000000000000000000000041;&#" + "0" * 80 + "65;", "AA"),
        ("a <b unclosed & b", "a <b unclosed & b"),
        ("x <!-- unclosed <i>y</i>", "x <!-- unclosed y"),
        ("<script>a <style>b</style>c", "a c"),
    ],
)
def test_strip_markup(spark, html, text):
    got = spark.createDataFrame([(html,)], "h string").select(strip_markup(F.col("h")).alias("t")).first().t
    assert got == text


def test_markup_equals_plain_patterns(spark):
    rng = random.Random(5)
    parts = ["<!--", "-->", "<script>", "</script >", "<STYLE a='>'>", "</style>", "<b", "</p>", ">", "<", " x ", "\n", "é", "scripts"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]

    def plain(text):
        text = re.sub("(?s)<!--.*?-->", "", text)
        text = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", text)
        return re.sub("</?[A-Za-z][^>]*>", "", text)

    rows = spark.createDataFrame([(t,) for t in texts], "h string").select("h", strip_markup(F.col("h")).alias("t")).collect()
    different = [(r.h, r.t, plain(r.h)) for r in rows if r.t != plain(r.h)]
    assert not different


@pytest.mark.parametrize("piece", ["<a ", "<!--", "<script>", "<style ", "<script></style>", "<script </script", "&#", "<!-->", "</script "])
def test_markup_takes_time_in_proportion(spark, piece):
    page = piece * (1_000_000 // len(piece))
    spark.createDataFrame([("<b>",)], "h string").select(strip_markup(F.col("h"))).collect()
    start = time.monotonic()
    spark.range(1).select(F.length(strip_markup(F.repeat(F.lit(piece), F.lit(len(page) // len(piece)))))).collect()
    assert time.monotonic() - start < 5


def test_missing_markers(spark):
    vals = ["", "nan", "N/A", "NULL", " nan", "Nan", "ok", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r.m for r in df.select(is_missing_text("t").alias("m")).collect()]
    assert got == [True, True, True, True, False, False, False, True]


def test_normalisation_expands_the_tokens_of_a_text_once(spark):
    df = spark.createDataFrame([("Isn't it?",)], "text string").select(normalize_text("text").alias("text"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Each time that a later step needs the text, Spark would expand its tokens again.
    assert plan.count(", n't,  not)") == 1
    assert df.first().text == "is not it"
