"""Similarity join of documents on the Jaccard similarity of their word shingles.

The join is exact. Shingles are ranked under many global orders; order ``j`` puts the ``j``-th of
``m`` random slices of all shingles first, and a document's prefix under it is what it has of that
slice. Two similar sets of bounded size differ in at most ``d`` shingles, so their prefixes agree
completely under at least ``m - d`` of the orders. Documents that don't agree with others under that
many orders are left out before any comparison. A prefix of several shingles, unlike a single one, is not shared by documents that
merely have a common passage or line, so common text makes no large groups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelchurn.llm.components import connected_components
from funnelchurn.llm.hash_filter import with_listed
from funnelchurn.llm.hashing import mix, shingles
from funnelchurn.llm.scratch import Scratch

#: Upper bounds of neighbouring size classes differ by this factor.
_CLASS_GROWTH = 1.7
#: Shingles and documents in one of the two blocks that are compared with each other at once.
_BLOCK_SHINGLES, _BLOCK_SETS = 250_000, 1000
#: Documents whose prefixes are sent to the JVM at once.
_CHUNK = 1000


def set_id(tokens: np.ndarray) -> int:
    """One fingerprint for a whole shingle set."""
    total = mix(tokens + np.uint64(len(tokens))).sum(dtype=np.uint64)
    return int(mix(np.array([total], np.uint64)).view(np.int64)[0])


@lru_cache(maxsize=None)
def _class_limit(number: int) -> int:
    return number + 1 if number < 4 else math.ceil(_class_limit(number - 1) * _CLASS_GROWTH)


def _class_of(size: int) -> int:
    number = 0
    while _class_limit(number) < size:
        number += 1
    return number


@lru_cache(maxsize=None)
def _orders(number: int, part: int, whole: int) -> tuple[int, int]:
    """Number of orders m of a size class, and under how many similar sets must agree.

    There are enough orders that a set hardly ever has as many empty prefixes as must agree.
    """
    limit = _class_limit(number)
    differ = 2 * limit * (whole - part) // (whole + part)
    if not differ:
        return 1, 1
    least = max(1, (_class_limit(number - 1) + 1) * part // whole)
    m = differ + 2
    while m < 2 * differ + 12:
        empty = m * (1 - 1 / m) ** least
        agree = m - differ
        if agree > empty and math.exp(agree - empty) * (empty / agree) ** agree < 1e-6:
            break
        m += 1 + m // 50
    return m, m - differ


def prefix_keys(tokens: np.ndarray, part: int, whole: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set's prefixes, and beside each how many of them a similar set must share.

    A set is filed under its own size class and those of the largest sets it can be similar to.
    The second array holds the class in its upper and the number in its lower 20 bits; two similar
    sets share at least the larger of their numbers of keys of some class.
    """
    size, found, needs = len(tokens), [tokens[:0]], [np.empty(0, np.int32)]
    for number in range(_class_of(size), _class_of(size * whole // part) + 1):
        m, agree = _orders(number, part, whole)
        if m == 1:  # sets so small that similar ones are equal
            continue
        salt = np.uint64(number * 0x9E3779B97F4A7C15 % 2**64)
        order = (mix(tokens ^ salt) >> np.uint64(11)) % np.uint64(m)
        prefix = np.zeros(m, np.uint64)
        np.add.at(prefix, order.astype(np.int64), mix(tokens + salt))
        full = np.flatnonzero(np.bincount(order.astype(np.int64), minlength=m))
        found.append(mix(prefix[full] + mix(full.astype(np.uint64) + salt)))
        if m - len(full) >= agree:  # similar sets may agree on empty prefixes alone
            found.append(mix(np.array([salt + np.uint64(m)], np.uint64)))
        need = max(1, agree - (m - len(full)))
        needs.append(np.full(len(found[-1]) if m - len(full) < agree else len(full) + 1,
                             number << 20 | need, np.int32))
    return np.concatenate(found), np.concatenate(needs)


def _sizes(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t or "", words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("text_hash"),
                pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([len(s) for s in sets], pa.int64())],
                ["doc_id", "text_hash", "node", "size"])
    return run


def _prefixes(words: int, part: int, whole: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()  # equal sets are filed once per task
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                nodes, keys, needs = [], [], []
                for text in batch.column("text").slice(start, _CHUNK).to_pylist():
                    tokens = shingles(text or "", words)
                    if not len(tokens) or (node := set_id(tokens)) in done:
                        continue
                    if len(done) >= 1_000_000:
                        done.clear()
                    done.add(node)
                    own, need = prefix_keys(tokens, part, whole)
                    keys.append(own)
                    needs.append(need)
                    nodes.append(np.full(len(own), node, np.int64))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)),
                         pa.array(np.concatenate(nodes)), pa.array(np.concatenate(needs))],
                        ["key", "node", "need"])
    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _CHUNK):
                rows = batch.slice(start, _CHUNK)
                sets = [shingles(t or "", words).view(np.int64)
                        for t in rows.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("node"),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(sets)))],
                    ["node", "tokens"])
    return run


def jaccard_components(docs: DataFrame, words: int = 5, part: int = 80, whole: int = 100
                       ) -> DataFrame:
    """Group documents linked by a shingle similarity of ``part / whole`` or more.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns, for each row of
    ``docs``, ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words; a shorter text counts as
    one run) and ``component_id``, the smallest ``doc_id`` reachable over links, itself included.
    Null and wordless texts have no shingles, link with nothing and are their own component. Rows
    with a null ``doc_id`` take part; repeated rows are copies of each other. An empty table gives
    an empty result.
    """
    scratch = Scratch(docs.sparkSession)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    sized = scratch.table(rows.mapInArrow(
        _sizes(words), f"doc_id {id_type}, text_hash long, node long, size long"), "sized")
    prefixes = rows.select("text").mapInArrow(
        _prefixes(words, part, whole), "key long, node long, need int")
    shared = scratch.table(_enough(_enough(scratch.table(_common(prefixes), "common"))), "shared")
    scratch.drop("common")

    chosen = scratch.table(sized.join(shared.select("node").distinct(), "node").groupBy("node").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("d")).select("node", "d.*"), "chosen")
    texts = with_listed(rows, chosen).where("listed").alias("r").join(
        chosen.alias("c"), F.col("r.doc_id").eqNullSafe(F.col("c.doc_id"))
        & (F.col("r.text_hash") == F.col("c.text_hash"))).select("node", "text")
    sets = scratch.table(texts.mapInArrow(_sets(words), "node long, tokens array<long>"), "sets")

    # First each document is compared with one other, the one it shares most prefixes with among the
    # leading members of its groups, so a large group of near copies never forms all its pairs. The
    # leaders are the documents with most company, which edits have touched least.
    company = shared.groupBy("node").agg(F.sum("members").alias("company"))
    key = Window.partitionBy("key")
    ranked = shared.join(company, "node").withColumn("rank", -F.col("company"))
    near = ranked.select("node", F.min(F.struct("rank", F.col("node").alias("a"))).over(key).alias("f")).where(
        "node != f.a").groupBy(F.col("node").alias("b"), "f.a").agg(F.count("*").alias("n"))
    best = near.groupBy("b").agg(F.max(F.struct("n", "a")).alias("best"))
    links = scratch.table(_linked(best.select("best.a", "b"), sets, part, whole), "first-links")
    parts = scratch.table(connected_components(links, scratch, "near"), "parts")

    # What is left are documents whose groups still hold several components. Groups with one leader
    # hold much the same documents and become one, and so do those whose leader follows another one,
    # so that few documents stand in several groups. Members are compared in blocks of bounded size.
    led = scratch.table(ranked.join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).select(
        "node", "component", F.min("component").over(key).alias("low"), F.max("component").over(key).alias("high"),
        F.min(F.struct("rank", F.col("node").alias("leader"))).over(key).alias("f")).where("low < high").select(
        "f.*", "node", "component").distinct(), "led")
    followed = led.groupBy(F.col("node").alias("leader")).agg(
        F.min(F.struct("rank", "leader")).alias("top"))
    groups = scratch.table(led.join(followed, "leader").select(
        F.col("top.leader").alias("leader"), "node", "component").distinct(), "groups")
    more = _block_links(groups, sets, part, whole)
    links = scratch.table(links.union(more), "links")
    parts = connected_components(links, scratch, "all")

    labelled = sized.join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = labelled.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("least_id"))
    result = scratch.table(labelled.join(least, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
        .alias("component_id")), "result")
    scratch.drop("sized", "shared", "chosen", "sets", "first-links", "parts", "led", "groups", "links")
    return result


def _common(prefixes: DataFrame) -> DataFrame:
    """Rows whose key occurs with two nodes or more, with the number of rows that have the key."""
    key = Window.partitionBy("key")
    return prefixes.select(
        "key", "node", "need", F.min("node").over(key).alias("low"),
        F.max("node").over(key).alias("high"), F.count("*").over(key).alias("members")) \
        .where("low < high").select("key", "node", "need", "members")


def _enough(common: DataFrame) -> DataFrame:
    """Drop nodes that share fewer keys with all others together than with one similar set. No row is
    left twice."""
    kept = common.groupBy("node", "need").agg(F.collect_set("key").alias("keys")).where(
        F.size("keys") >= F.col("need").bitwiseAND(0xFFFFF))
    return _common(kept.select(F.explode("keys").alias("key"), "node", "need"))


def _block_links(groups: DataFrame, sets: DataFrame, part: int, whole: int) -> DataFrame:
    """Links between components within groups ``(leader, node, component)``.

    A group is dealt into blocks of about ``_BLOCK_SHINGLES`` shingles or fewer, and each two blocks meet in a
    task of their own. Of the links between two components one is returned.
    """
    sized = groups.join(sets.select("node", F.size("tokens").alias("size")), "node")
    spread = sized.groupBy("leader").agg(
        F.ceil(F.greatest(F.sum("size") / _BLOCK_SHINGLES, F.count("*") / _BLOCK_SETS))
        .cast("int").alias("blocks"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = groups.join(spread, "leader").select(
        "leader", "node", "component", own.alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "leader", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        "node", "component")

    def compare(rows: pa.Table) -> pa.Table:
        nodes, of = (rows.column(c).to_numpy() for c in ("node", "component"))
        lists = rows.column("tokens").combine_chunks()
        size = np.diff(lists.offsets.to_numpy())
        _, token, count = np.unique(lists.flatten().to_numpy(), return_inverse=True,
                                    return_counts=True)
        owner = np.repeat(np.arange(len(nodes)), size)
        shared = count[token] > 1
        place = np.cumsum(count > 1) - 1
        token, owner = place[token[shared]], owner[shared]
        order = np.argsort(token, kind="stable")
        token, owner = token[order], owner[order]
        common = np.zeros((len(nodes), len(nodes)), np.float32)
        for start in range(0, int(token[-1]) + 1 if len(token) else 0, 4096):
            a, b = np.searchsorted(token, [start, start + 4096])
            has = np.zeros((len(nodes), 4096), np.float32)
            has[owner[a:b], token[a:b] - start] = 1
            common += has @ has.T
        similar = common * whole >= (size[:, None] + size - common) * part
        a, b = np.nonzero(similar & (of[:, None] < of))
        _, one = np.unique(np.stack([of[a], of[b]]), axis=1, return_index=True)
        return pa.table({"a": pa.array(nodes[a[one]]), "b": pa.array(nodes[b[one]])})

    return dealt.join(sets, "node").groupBy("leader", "i", "j").applyInArrow(
        compare, "a long, b long").distinct()


def _linked(pairs: DataFrame, sets: DataFrame, part: int, whole: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("node").alias("a"), F.col("tokens").alias("ta")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("tokens").alias("tb")), "b")
    common = F.size(F.array_intersect("ta", "tb"))
    return both.select("a", "b", (F.size("ta") + F.size("tb")).alias("n"), common.alias("c")) \
        .where(F.col("c") * whole >= (F.col("n") - F.col("c")) * part).select("a", "b").distinct()
