"""Find benchmark passages in documents by winnowed fingerprints.

Of all hashes of short word runs, winnowing keeps the least one in each sliding window. Any passage
that covers a whole window has the same fingerprint wherever it stands, so no shared passage of the
wanted length is missed, while only every few words one fingerprint has to be joined. Documents with
a hit are then compared word for word. All work is done by DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.arrays import sliding
from funnelchurn.llm.scratch import Scratch

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: ASCII characters other than digits and letters separate words.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _word_hashes(text: Column) -> Column:
    return F.transform(F.filter(F.split(text, _BETWEEN), lambda w: w != ""),
                       lambda w: F.xxhash64(w))


def _loose_words(text: str) -> Column:
    """Word hashes that ignore the case of all letters; equal words have equal hashes.

    The capital sigma is replaced first, as its small form depends on what follows it.
    """
    return _word_hashes(F.lower(F.replace(F.col(text), F.lit("Σ"), F.lit("σ"))))


def _exact_words(text: str) -> Column:
    """Word hashes that ignore the case of A-Z only."""
    return _word_hashes(F.translate(text, _UPPER, _UPPER.lower()))


def _runs(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; none if there are fewer words."""
    return sliding(words, size, F.xxhash64)


def winnow(words: Column, shortest: int) -> Column:
    """Fingerprints of a word sequence; two that share ``shortest`` words in a row share one."""
    size = (shortest + 1) // 2
    return F.array_distinct(sliding(_runs(words, size), shortest - size + 1, F.least))


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """How much of each row of ``docs(doc_id, text)`` stands in ``benchmark(item_id, text)``.

    A document's word is hit if it lies in a run of ``window`` words that an item has too; an item
    with fewer words must occur as a whole. Returns ``doc_id``, ``n_words``, ``n_hit`` and ``items``,
    the ids of the items found. Case of A-Z is ignored.

    Null and wordless texts have no words and no hits, on either side. Items with a null id count as
    hits but aren't listed; repeated items change nothing; repeated documents get equal results.
    Other columns are ignored; an empty table of documents gives no rows, one of items no hits.
    """
    scratch = Scratch(docs.sparkSession)
    items = benchmark.select(
        "item_id", _loose_words("text").alias("loose"), _exact_words("text").alias("exact")) \
        .where(F.size("exact") > 0).withColumn("length", F.least(F.size("exact"), F.lit(window)))
    items = scratch.table(items, "items")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())
    windows = scratch.table(reduce(DataFrame.union, (
        items.where(F.col("length") == size).select(
            "item_id", "length", F.explode(_runs(F.col("exact"), size)).alias("run"))
        for size in lengths), items.select("item_id", "length", F.lit(0).cast("long").alias("run"))
        .limit(0)).distinct(), "windows")

    # Items of full length share one kind of fingerprints, shorter ones another.
    kinds = {min(lengths): F.col("length") < window} if lengths and lengths[0] < window else {}
    if lengths and lengths[-1] == window:
        kinds[window] = F.col("length") == window
    prints = scratch.table(reduce(DataFrame.union, (
        items.where(which).select(F.explode(winnow(F.col("loose"), size)).alias("print"))
        for size, which in kinds.items()), windows.select(F.col("run").alias("print")).limit(0))
        .distinct().withColumn("found", F.lit(1)), "prints")

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    hashed = rows.select("doc_id", "text_hash", _loose_words("text").alias("loose"))
    one_null, empty = F.array(F.lit(None).cast("long")), F.array().cast("array<bigint>")
    marked = hashed.select(
        "doc_id", "text_hash", F.greatest(F.size("loose"), F.lit(0)).cast("long").alias("n_words"),
        F.explode(F.concat(one_null, *(F.coalesce(winnow(F.col("loose"), size), empty)
                                       for size in kinds))).alias("print"))
    sized = scratch.table(
        marked.join(prints, "print", "left").groupBy("doc_id", "text_hash", "n_words").agg(
            F.sum(F.when(F.col("print").isNull(), 1).otherwise(0)).alias("copies"),
            F.max("found").alias("found")), "sized")

    suspects = scratch.table(sized.where("found = 1").select(
        F.col("doc_id").alias("suspect"), F.col("text_hash").alias("suspect_hash")), "suspects")
    texts = rows.join(suspects, F.col("doc_id").eqNullSafe(F.col("suspect"))
                      & (F.col("text_hash") == F.col("suspect_hash"))).select(
        "doc_id", "text_hash", _exact_words("text").alias("exact"))
    places = reduce(DataFrame.union, (
        texts.select("doc_id", "text_hash", F.lit(size).alias("length"),
                     F.posexplode(_runs(F.col("exact"), size)).alias("start", "run"))
        for size in lengths), texts.select(
        "doc_id", "text_hash", F.lit(0).alias("length"), F.lit(0).alias("start"),
        F.col("text_hash").alias("run")).limit(0))
    hits = scratch.table(places.join(
        windows.select("length", "run").distinct(), ["length", "run"], "left_semi"), "hits")
    key = ["doc_id", "text_hash"]
    spans = hits.groupBy(*key).agg(F.size(F.array_distinct(F.flatten(F.transform(
        F.collect_set(F.struct("start", "length")),
        lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1))))).alias("n_hit"))
    named = hits.select(*key, "length", "run").distinct().join(windows, ["length", "run"]).groupBy(
        *key).agg(F.collect_set("item_id").alias("items"))
    found = spans.alias("s").join(
        named.alias("n"), F.col("s.doc_id").eqNullSafe(F.col("n.doc_id"))
        & (F.col("s.text_hash") == F.col("n.text_hash"))).select(
        F.col("s.doc_id").alias("hit_id"), F.col("s.text_hash").alias("hit_hash"), "n_hit", "items")
    result = sized.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))) \
        .join(found, F.col("doc_id").eqNullSafe(F.col("hit_id"))
              & (F.col("text_hash") == F.col("hit_hash")), "left")
    id_type = items.schema["item_id"].dataType.simpleString()
    return result.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{id_type}>")).alias("items"))
