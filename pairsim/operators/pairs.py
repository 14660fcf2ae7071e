"""DataFrame operators that turn raw question pairs into the feature table.

``pair_features`` is the core: given two normalised text columns it adds the
22 stored features in their fixed order. Every feature except the four fuzzy
scores is a built-in expression; the fuzzy scores come from one Arrow-batched
Python step, so a plan has exactly one Python evaluation node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsim.functions import features as feat
from pairsim.functions.fuzzy import fuzzy_scores
from pairsim.functions.text import is_missing_text, normalize_text, ws_tokens
from pairsim.functions.vocab import STOP_WORDS

TEXT_COLUMNS = ("question1", "question2")


def spread(df: DataFrame) -> DataFrame:
    """Deal rows evenly over all tasks, ahead of costly work on each of them.

    Tables often arrive in a few files or row groups, or with most rows in one
    partition, which would leave that work to few tasks. Texts of pairs are small
    against the time that their features take.
    """
    spark = df.sparkSession
    shuffled = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(shuffled, spark.sparkContext.defaultParallelism))


def markers_to_null(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Texts that are empty or a missing-value marker become NULL."""
    return df.withColumns(
        {c: F.when(is_missing_text(c), F.lit(None).cast("string")).otherwise(F.col(c)) for c in columns}
    )


def drop_incomplete(df: DataFrame, text_columns=TEXT_COLUMNS) -> DataFrame:
    """Treat marker texts as missing, then drop rows with any missing column."""
    return markers_to_null(df, text_columns).dropna("any")


def filter_label(df: DataFrame, value: int, label: str = "is_duplicate") -> DataFrame:
    return df.where(F.col(label) == value)


def select_features(df: DataFrame, group: str, keep=("id", "is_duplicate")) -> DataFrame:
    """Project one named feature group (see ``FEATURE_GROUPS``)."""
    cols = [c for c in keep if c in df.columns] + list(feat.FEATURE_GROUPS[group])
    return df.select(*cols)


def normalize_pairs(df: DataFrame, columns=TEXT_COLUMNS) -> DataFrame:
    """Replace each text column by its normalised form."""
    return df.withColumns({c: normalize_text(c) for c in columns})


def pair_features(
    df: DataFrame,
    a: str = "question1",
    b: str = "question2",
    autojunk: bool = True,
    corrected: bool = False,
    stop_words=None,
) -> DataFrame:
    """Append the 22 features of two normalised text columns, in stored order.

    ``corrected=True`` fills ``longest_substr_ratio`` with the real longest
    common substring ratio instead of the constant 0.0 the stored table has.
    """
    stops = STOP_WORDS if stop_words is None else tuple(stop_words)
    ta, tb = "__t1", "__t2"
    staged = df.withColumns({ta: ws_tokens(F.col(a)), tb: ws_tokens(F.col(b))})
    t1, t2 = F.col(ta), F.col(tb)
    ca, cb = F.col(a), F.col(b)
    cols: dict[str, Column] = {}
    cols.update(feat.word_overlap_columns(ca, cb))
    cols.update(feat.token_ratio_columns(t1, t2, stops))
    cols.update(feat.length_columns(t1, t2))
    if corrected:
        cols["longest_substr_ratio"] = feat.longest_substr_ratio(ca, cb)
    cols["__fz"] = fuzzy_scores(ca, cb, autojunk)
    out = staged.withColumns(cols)
    out = out.withColumns({f: F.col("__fz")[f] for f in feat.FUZZY})
    return out.drop("__fz", ta, tb)


def build_features(pairs: DataFrame, autojunk: bool = True, corrected: bool = False) -> DataFrame:
    """Raw labelled pairs to the 28-column feature table.

    Drops incomplete rows (marker texts count as missing), normalises both
    texts and appends the 22 features. Repeated rows are kept; a text that
    normalises to the empty string keeps its row.
    """
    base = drop_incomplete(pairs.select("id", "qid1", "qid2", *TEXT_COLUMNS, "is_duplicate"))
    return pair_features(normalize_pairs(spread(base)), autojunk=autojunk, corrected=corrected)


def build_test_features(test_pairs: DataFrame, autojunk: bool = True) -> DataFrame:
    """Unlabelled test pairs to features; rows with a missing text are skipped."""
    base = drop_incomplete(test_pairs.select("test_id", *TEXT_COLUMNS))
    return pair_features(normalize_pairs(spread(base)), autojunk=autojunk)


def one_row_per_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Keep one row per id; rows sharing an id are identical copies.

    An aggregation with ``any_value`` is planned as a partial (map-side)
    aggregate followed by a shuffle of one row per id and partition, so the
    copies never travel. A hot id costs one row per map task, not its count.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.any_value(c).alias(c) for c in others]).select(*df.columns)
