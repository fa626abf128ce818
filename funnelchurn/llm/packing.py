"""Pack tokenized documents into rows of equal length for training.

Each task encodes its documents and packs them in blocks of bounded size, so nothing is shuffled.
Within a block, pieces go by falling length into the fullest row that still has room, which a
segment tree over the remaining capacities finds.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from funnelchurn.llm.token_counts import (
    PretokenTable,
    piece_encoder,
    splitter,
    worker_table,
)


class _Capacities:
    """Rows by remaining capacity, with a segment tree that tells which capacities occur."""

    def __init__(self, most: int):
        self._leaves = 1 << int(most).bit_length()
        self._any = [False] * (2 * self._leaves)
        self._rows: list[list[int]] = [[] for _ in range(most + 1)]

    def add(self, capacity: int, row: int) -> None:
        self._rows[capacity].append(row)
        i = capacity + self._leaves
        while i and not self._any[i]:
            self._any[i] = True
            i //= 2

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least capacity of ``size`` or more."""
        i = size + self._leaves
        while not self._any[i]:
            while i & 1:  # a right child: what lies to its right is under an ancestor
                i //= 2
            if not i:
                return None
            i += 1
        while i < self._leaves:
            i = 2 * i if self._any[2 * i] else 2 * i + 1
        capacity = i - self._leaves
        row = self._rows[capacity].pop()
        if not self._rows[capacity]:
            self._any[i] = False
            while i > 1 and not self._any[i ^ 1]:
                i //= 2
                self._any[i] = False
        return capacity, row


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of indices into ``sizes`` (1 to ``length`` each), packed by best fit decreasing."""
    rows: list[list[int]] = []
    free = _Capacities(length)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = free.take(sizes[item])
        if found is None:
            found = length, len(rows)
            rows.append([])
        capacity, row = found
        rows[row].append(item)
        if capacity > sizes[item]:
            free.add(capacity - sizes[item], row)
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048,
                   block_tokens: int = 4_000_000, cache_size: int = 400_000) -> DataFrame:
    """Rows of ``length`` token ids made of the texts of ``docs(doc_id, text)``.

    A document of more than ``length`` tokens is split into pieces; nothing is lost and no other
    document is split. Returns one row for each packed row:

    * ``input_ids``: the ids, little-endian, two bytes each (four if the vocabulary needs them);
      the end is filled with zeros,
    * ``cumulative_lengths``: 0 and the end of each segment,
    * ``position_resets``: where position ids start again at 0, once for each segment,
    * ``doc_ids`` and ``first_tokens``: of which document a segment is, and from which token on.

    Null and empty texts have no tokens and so no segment. Rows with a null ``doc_id`` and repeated
    rows are packed each. Other columns are ignored; an empty table gives no rows. How documents
    are combined depends on the table's partitions, the segments don't.
    """
    rows = docs.select("doc_id", "text")
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    job = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer.from_str(definition.value)
        width = 2 if own.get_vocab_size() <= 1 << 16 else 4

        piece_ids = piece_encoder(own)

        def packed(ids: list[int]) -> bytes:
            return struct.pack(f"<{len(ids)}{'H' if width == 2 else 'I'}", *ids)

        split = splitter(own)
        look_up = worker_table(("ids", job), lambda: PretokenTable(
            lambda p: packed(piece_ids(p)), {}, cache_size)).__getitem__
        pieces: list[tuple[object, int, bytes]] = []
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(),
                                    batch.column("text").to_pylist()):
                if not text:
                    continue
                words = split(text)
                ids = b"".join(map(look_up, words)) if words is not None else packed(
                    own.encode(text, add_special_tokens=False).ids)
                step = length * width
                for start in range(0, len(ids), step):
                    pieces.append((doc_id, start // width, ids[start:start + step]))
                waiting += len(ids) // width
                if waiting >= block_tokens:
                    yield from _packed(pieces, length, width, batch.schema.types[0])
                    pieces, waiting = [], 0
        if pieces:
            yield from _packed(pieces, length, width, batch.schema.types[0])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, "input_ids binary, cumulative_lengths array<int>, "
                                f"position_resets array<int>, doc_ids array<{id_type}>, "
                                "first_tokens array<int>")


def _packed(pieces: list[tuple[object, int, bytes]], length: int, width: int, id_type: pa.DataType,
            chunk: int = 1000) -> Iterator[pa.RecordBatch]:
    packed = best_fit([len(ids) // width for *_, ids in pieces], length)
    for start in range(0, len(packed), chunk):
        rows = [[pieces[i] for i in row] for row in packed[start:start + chunk]]
        ends = [np.cumsum([0, *(len(ids) // width for *_, ids in row)]) for row in rows]
        yield pa.RecordBatch.from_arrays([
            pa.array([b"".join(ids for *_, ids in row).ljust(length * width, b"\0")
                      for row in rows], pa.binary()),
            pa.array(ends, pa.list_(pa.int32())),
            pa.array([e[:-1] for e in ends], pa.list_(pa.int32())),
            pa.array([[doc for doc, *_ in row] for row in rows], pa.list_(id_type)),
            pa.array([[first for _, first, _ in row] for row in rows], pa.list_(pa.int32()))],
            ["input_ids", "cumulative_lengths", "position_resets", "doc_ids", "first_tokens"])
