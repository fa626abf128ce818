"""Reject documents whose statistics are outliers among documents like them.

For each language and source, the centre and spread of several text statistics are estimated from
the most regular part of the documents alone (minimum covariance determinant), so that junk can't
widen the limits it is measured by. All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchurn.functions.distributions import chi2_sf
from funnelchurn.llm.arrays import let, sliding
from funnelchurn.llm.scratch import Scratch

_SPACE = r"[ \t-\r]+"
_WINDOW = 8
FEATURES = ("word_length", "symbols", "duplicate_lines", "repeated_words", "capitals")
#: Spread that every statistic has at least, in its transformed unit; it counts as this many rows.
_FLOOR, _FLOOR_ROWS = 0.3, 5.0


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur more than once in the text."""
    windows = sliding(F.transform(words, lambda w: F.xxhash64(w)), _WINDOW, F.xxhash64)

    def covered(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ranked, lambda r: F.filter(r, lambda x, i: (
            x["h"] == F.get(r, i - 1)["h"]) | (x["h"] == F.get(r, i + 1)["h"])))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda x, i: F.least(
                F.lit(_WINDOW), F.coalesce(F.get(s, i + 1) - x, F.lit(_WINDOW)))),
            F.lit(0), lambda a, b: a + b))

    return let(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w))).cast("long")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and counts for each row of ``docs``.

    Words are runs of characters other than ASCII white space. ``word_chars`` counts their
    characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that
    equal an earlier line, ``n_repeat_words`` the words in windows of eight words that occur twice or
    more, and ``n_capitals`` the letters A-Z. A null text has none of these.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select(
        "doc_id", "lang", "source", text.alias("text"),
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")).alias("lines"))
    return split.select(
        "doc_id", "lang", "source", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"))


def _features(stats: DataFrame) -> DataFrame:
    """The counts as roughly symmetric numbers that don't depend on a text's length.

    Repetition weighs little at first: a short text may well end with the line it began with.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return stats.withColumns({
        "word_length": 4 * F.log(chars / words),
        "symbols": F.log1p(100 * F.col("n_symbols") / chars),
        "duplicate_lines": F.log1p(20 * F.col("n_dup_lines") / words),
        "repeated_words": F.log1p(4 * F.col("n_repeat_words") / words),
        "capitals": F.log1p(100 * F.col("n_capitals") / chars)})


def _factored(moments: DataFrame) -> DataFrame:
    """Cholesky factor ``l_i_j`` of each group's covariance ``c_i_j``, column by column."""
    size = len(FEATURES)
    for j in range(size):
        for i in range(j, size):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j),
                          F.col(f"c_{i}_{j}"))
            value = F.sqrt(F.greatest(rest, F.lit(1e-9))) if i == j else rest / F.col(f"l_{j}_{j}")
            moments = moments.withColumn(f"l_{i}_{j}", value)
    return moments


def _consistency(share: float) -> float:
    """What the covariance of the closest ``share`` of normal rows is multiplied by to be that of all."""
    if share >= 1:
        return 1.0
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - chi2_sf(middle, len(FEATURES)) < share else (low, middle)
    return share / (1 - chi2_sf(high, len(FEATURES) + 2))


def _estimates(rows: DataFrame, share: float) -> DataFrame:
    """Mean and factored covariance of the features for each language and source.

    ``rows`` are the closest ``share`` of each group.
    """
    factor = _consistency(share)
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    sums = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.avg(f).alias(f"m_{i}") for i, f in enumerate(FEATURES)),
        *(F.covar_pop(FEATURES[i], FEATURES[j]).alias(f"s_{i}_{j}") for i, j in pairs))
    return _factored(sums.select("lang", "source", *(f"m_{i}" for i in range(len(FEATURES))), *(
        ((factor * F.col("n") * F.col(f"s_{i}_{j}") + (_FLOOR_ROWS * _FLOOR ** 2 if i == j else 0.0))
         / (F.col("n") + _FLOOR_ROWS) + (_FLOOR ** 2 / 4 if i == j else 0.0)).alias(f"c_{i}_{j}")
        for i, j in pairs)))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance to the own group's centre."""
    groups = estimates.withColumnsRenamed({"lang": "group_lang", "source": "group_source"})
    joined = rows.join(groups, F.col("lang").eqNullSafe(F.col("group_lang"))
                       & F.col("source").eqNullSafe(F.col("group_source")), "left")
    for i, f in enumerate(FEATURES):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"y_{k}"), range(i),
                      F.col(f) - F.col(f"m_{i}"))
        joined = joined.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    total = reduce(lambda a, b: a + b, (F.col(f"y_{i}") ** 2 for i in range(len(FEATURES))))
    return joined.select(*rows.columns, total.alias("distance"))


def judge_quality(docs: DataFrame, regular_share: float = 0.5, steps: int = 3,
                  cutoff: float = 60.0) -> DataFrame:
    """Statistics of each row of ``docs(doc_id, text, lang, source)`` and whether to keep it.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated windows. Of the others,
    those with a squared Mahalanobis distance over ``cutoff`` are rejected. Centre and covariance
    come from the ``regular_share`` of a group that lies closest to them, found in ``steps`` steps
    that start at the group's medians; so junk can fill almost half of a group without setting its
    limits. A small fixed spread is added, so a group of few or of equal documents rejects nothing
    that is ordinary.

    Null languages and sources form groups of their own. A null text counts as empty and fails.
    Repeated rows are judged alike, other columns are ignored, an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    stats = scratch.table(_features(text_statistics(docs)).withColumn(
        "base_failed", (F.col("n_words") < 20)
        | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))), "statistics")
    usable = stats.where(~F.col("base_failed")).select("lang", "source", *FEATURES)
    medians = usable.groupBy("lang", "source").agg(
        *(F.percentile_approx(f, 0.5).alias(f"m_{i}") for i, f in enumerate(FEATURES)))
    estimates = scratch.table(medians.select("*", *(
        F.lit(float(i == j)).alias(f"l_{i}_{j}")
        for i in range(len(FEATURES)) for j in range(i + 1))), "start")
    for step in range(steps):
        near = _with_distance(usable, estimates)
        limits = scratch.table(near.groupBy("lang", "source").agg(
            F.percentile_approx("distance", regular_share).alias("limit")).withColumnsRenamed(
            {"lang": "limit_lang", "source": "limit_source"}), f"limits-{step}")
        regular = near.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                            & F.col("source").eqNullSafe(F.col("limit_source"))).where(
            "distance <= limit")
        estimates = scratch.table(_estimates(regular, regular_share), f"estimates-{step}")
    return _with_distance(stats, estimates).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff))
        .alias("kept"), "distance")
