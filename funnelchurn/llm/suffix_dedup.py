"""Remove passages that occur more than once in a corpus, byte by byte.

A suffix array lists all places of a text in an order that puts equal beginnings side by side. Here
the beginning is the first ``length`` bytes, the order is that of their fingerprints, and the array
is a family of sorted levels: each new batch of text gets an array of its own, is scanned against the
existing levels for matches, and levels of equal size merge, so that a text is moved only a
logarithmic number of times.

The arrays are spread over the cluster by content. Every window of ``length`` bytes belongs to the
least hash of the short runs inside it, so equal windows meet in one task wherever they stand, and
neighbouring windows mostly travel together as one stretch of text. Stretches whose least hash
occurs nowhere else can't match and stay where they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelchurn.llm.hashing import sliding_min, window_hashes
from funnelchurn.llm.scratch import Scratch

#: Places within a block of text take this many low bits beside their hash.
_PLACE_BITS = 22
_BLOCK = 1 << 21
#: Windows that get one array at a time.
_BATCH = 1 << 20


def stretches(text: bytes, length: int, run: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split the windows of a text into stretches with one least hash each.

    Returns for each stretch the hash, its first window and the number of windows. A hash that wins
    at two places of the text makes two stretches, even if they touch.
    """
    x = np.frombuffer(text, np.uint8)
    found = []
    for start in range(0, max(len(x) - length + 1, 0), _BLOCK):
        h = window_hashes(x[start:start + _BLOCK + length - 1], run)
        places = np.arange(len(h), dtype=np.uint64)
        least = sliding_min(h >> np.uint64(_PLACE_BITS) << np.uint64(_PLACE_BITS) | places,
                            length - run + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        found.append((least[first] >> np.uint64(_PLACE_BITS), first + start,
                      np.diff(np.append(first, len(least)))))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    hashes, first, count = map(np.concatenate, zip(*found))
    return hashes.astype(np.int64), first, count


class IndexFamily:
    """Sorted arrays of window fingerprints, each level about twice as large as the next.

    A fingerprint is kept once, with the window that brought it first.
    """

    def __init__(self):
        self._levels: list[list[np.ndarray]] = []  # fingerprints, windows, whether reported

    def add(self, prints: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Enter a batch; return all windows newly known to have an equal one elsewhere."""
        order = np.argsort(prints, kind="stable")
        prints, windows = prints[order], windows[order]
        new = np.concatenate([[True], prints[1:] != prints[:-1]]) if len(prints) else prints == 0
        twice = ~new
        twice[:-1] |= ~new[1:]
        found = [windows[twice]]
        reported, keep = twice, new
        for level in self._levels:
            at = np.searchsorted(level[0], prints)
            at[at == len(level[0])] = 0
            match = level[0][at] == prints
            found.append(windows[match & ~reported])
            reported, keep = reported | match, keep & ~match
            hit = np.unique(at[match])
            hit = hit[~level[2][hit]]
            found.append(level[1][hit])
            level[2][hit] = True
        if keep.any():
            self._levels.append([prints[keep], windows[keep], reported[keep]])
        while len(self._levels) > 1 and len(self._levels[-2][0]) <= 2 * len(self._levels[-1][0]):
            last, before = self._levels.pop(), self._levels.pop()
            merged = [np.concatenate(pair) for pair in zip(before, last)]
            order = np.argsort(merged[0], kind="stable")
            self._levels.append([part[order] for part in merged])
        return np.concatenate(found)


def _anchors(length: int, run: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = [np.empty(0, np.int64)]
            rows = [np.empty(0, np.int64)]
            for i, text in enumerate(batch.column("text").to_pylist()):
                own = stretches((text or "").encode("utf-8", "surrogatepass"), length, run)[0]
                hashes.append(own)
                rows.append(np.full(len(own), i))
            take = pa.array(np.concatenate(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(hashes)), batch.column("doc_id").take(take),
                 batch.column("text_hash").take(take)], ["anchor", "doc_id", "text_hash"])
    return work


def _candidates(length: int, run: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                rows, anchors, firsts, parts = [], [], [], []
                for i, (text, wanted) in enumerate(zip(part.column("text").to_pylist(),
                                                       part.column("anchors").to_pylist())):
                    text = text.encode("utf-8", "surrogatepass")
                    hashes, first, count = stretches(text, length, run)
                    for k in np.flatnonzero(np.isin(hashes, np.array(wanted, np.int64))):
                        rows.append(i)
                        anchors.append(hashes[k])
                        firsts.append(first[k])
                        parts.append(text[first[k]:first[k] + count[k] + length - 1])
                take = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors, pa.int64()), part.column("doc_id").take(take),
                     part.column("text_hash").take(take), pa.array(firsts, pa.int64()),
                     pa.array(parts, pa.binary())],
                    ["anchor", "doc_id", "text_hash", "first", "stretch"])
    return work


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    values = np.sort(values)
    cut = np.flatnonzero(np.diff(values) != 1)
    return values[np.append(0, cut + 1)], values[np.append(cut, len(values) - 1)]


def _matches(length: int):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = IndexFamily()
        known: list[pa.RecordBatch] = []  # of each stretch so far: document and first window
        places = np.zeros(1, np.int64)  # number of the first window of each stretch, and the next

        def enter(texts: list[bytes]) -> pa.RecordBatch | None:
            nonlocal places
            prints = [window_hashes(np.frombuffer(t, np.uint8), length) for t in texts]
            # One number is left out after each stretch, so runs end with it.
            starts = places[-1] + np.cumsum([0, *(len(p) + 1 for p in prints)])
            windows = np.concatenate([np.arange(s, s + len(p)) for s, p in zip(starts, prints)])
            places = np.concatenate([places[:-1], starts])
            found = index.add(np.concatenate(prints), windows)
            if not len(found):
                return None
            low, high = _runs(found)
            rows = np.searchsorted(places, low, "right") - 1
            origin = pa.Table.from_batches(known).take(pa.array(rows)).combine_chunks()
            first = origin.column("first").to_numpy() + low - places[rows]
            return pa.RecordBatch.from_arrays(
                [origin.column("doc_id").combine_chunks(),
                 origin.column("text_hash").combine_chunks(), pa.array(first),
                 pa.array(first + high - low + length)], ["doc_id", "text_hash", "start", "end"])

        for batch in batches:
            texts, waiting, begun = batch.column("stretch").to_pylist(), 0, 0
            for i, text in enumerate(texts):
                waiting += len(text) - length + 1
                if waiting >= _BATCH or i == len(texts) - 1:
                    known.append(batch.select(["doc_id", "text_hash", "first"])
                                 .slice(begun, i + 1 - begun))
                    if (out := enter(texts[begun:i + 1])) is not None:
                        yield out
                    waiting, begun = 0, i + 1
    return work


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a document's matches and take them out."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column("text").to_pylist(),
                               batch.column("matches").to_pylist()):
            text = (text or "").encode("utf-8", "surrogatepass")
            merged: list[list[int]] = []
            for s in sorted(((m["start"], m["end"]) for m in spans or []), key=lambda m: m[0]):
                if merged and s[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], s[1])
                else:
                    merged.append([*s])
            ends = [0, *(e for _, e in merged)]
            starts = [*(s for s, _ in merged), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            removed.append([{"start": a, "end": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.list_(span)),
             pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Remove each byte that lies in a ``length``-byte string found at two places or more.

    Texts of ``docs(doc_id, text)`` count as UTF-8 bytes; the two places may overlap or lie in one
    document, no string crosses documents, and all are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (runs ``start``, ``end`` in bytes, end exclusive, as long as possible)
    and ``kept``, the remaining bytes, which may begin or end within a character.

    Null and empty texts have no bytes. Repeated rows are copies of each other and lose the same
    bytes. Other columns are ignored; an empty table gives no rows.
    """
    run = max(1, length // 6)
    spark = docs.sparkSession
    scratch = Scratch(spark)
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    anchors = scratch.table(rows.where(F.octet_length("text") >= length).mapInArrow(
        _anchors(length, run), f"anchor long, doc_id {id_type}, text_hash long"), "anchors")
    repeated = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    wanted = anchors.join(repeated, "anchor", "left_semi").groupBy(
        F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")).agg(
        F.collect_set("anchor").alias("anchors"))
    same = (F.col("doc_id").eqNullSafe(F.col("own_id"))
            & F.col("text_hash").eqNullSafe(F.col("own_hash")))
    moved = rows.join(wanted, same).select("doc_id", "text", "text_hash", "anchors").mapInArrow(
        _candidates(length, run), f"anchor long, doc_id {id_type}, text_hash long, first long, "
                                  "stretch binary")
    matches = moved.repartition("anchor").mapInArrow(
        _matches(length), f"doc_id {id_type}, text_hash long, start long, end long")
    spans = matches.groupBy(F.col("doc_id").alias("own_id"), F.col("text_hash").alias("own_hash")) \
        .agg(F.collect_set(F.struct("start", "end")).alias("matches"))
    return rows.join(spans, same, "left").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "text", "matches").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes long, removed array<struct<start:long,end:long>>, "
              "kept binary")
