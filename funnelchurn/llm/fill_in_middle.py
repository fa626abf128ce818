"""Fill-in-the-middle training texts: a text cut twice, with the middle part moved to the end.

A text is cut between units, which are runs of ASCII letters or single other characters. The places
where units end are kept as a compressed set: one container for each 65,536 characters, holding a
sorted array, a bitmap or runs, whichever is smallest, and the number of units before each container.
The end of the n-th unit is then found by a search for its container and a selection inside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = "<[PSM]>"
_SPAN = 1 << 16


class _Array:
    """Few members: their sorted offsets."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class _Runs:
    """Members that follow each other: where each run starts, and how many members precede it."""

    def __init__(self, places: np.ndarray, firsts: np.ndarray):
        self.starts, self.before = places[firsts].astype(np.uint16), firsts.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class _Bitmap:
    """Many scattered members: one bit for each offset, and the members before each 64 bits."""

    def __init__(self, member: np.ndarray):
        bits = np.zeros(_SPAN, bool)
        bits[:len(member)] = member
        self.bits = np.packbits(bits).reshape(-1, 8)
        self.before = np.concatenate([[0], np.cumsum(bits.reshape(-1, 64).sum(1))])

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.before, k, "right")) - 1
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.bits[word]))[k - self.before[word]])


def _container(member: np.ndarray) -> tuple[int, _Array | _Runs | _Bitmap]:
    """Number of members, and the smallest container that holds them."""
    places = np.flatnonzero(member)
    firsts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
    if 4 * len(firsts) < min(2 * len(places), _SPAN // 8):
        return len(places), _Runs(places, firsts)
    return len(places), _Array(places) if 2 * len(places) < _SPAN // 8 else _Bitmap(member)


class Boundaries:
    """The places of a text, in characters, where its units end."""

    def __init__(self, text: str):
        counts, self.containers = [0], []
        for start in range(0, len(text), _SPAN):
            part = text[start:start + _SPAN + 1].encode("utf-32-le", "surrogatepass")
            letter = (np.frombuffer(part, np.uint32) | 32) - np.uint32(97) < 26
            last = np.ones(min(_SPAN, len(text) - start), bool)
            inner = letter[:-1] & letter[1:]
            last[:len(inner)] = ~inner
            count, container = _container(last)
            counts.append(count)
            self.containers.append(container)
        self.before = np.cumsum(counts)

    def __len__(self) -> int:
        return int(self.before[-1])

    def end(self, units: int) -> int:
        """Where the first ``units`` units end."""
        if not units:
            return 0
        at = int(np.searchsorted(self.before, units - 1, "right")) - 1
        return at * _SPAN + self.containers[at].select(units - 1 - int(self.before[at])) + 1


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Number of units, and both cuts, for two random numbers each."""
    found = []
    for text, a, b in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist()):
        ends = Boundaries(text)
        n = len(ends)
        found.append((n, *map(ends.end, sorted((a % (n + 1), b % (n + 1))))))
    columns = zip(*found) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                      ["units", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20
                   ) -> DataFrame:
    """Cut each document into prefix, middle and suffix, and put the middle last.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. ``plain`` percent of the texts
    stay as they are; of the others, ``suffix_first`` percent have the suffix in front (``spm``), the
    rest the prefix (``psm``). Cuts and forms are drawn from ``seed`` and ``doc_id`` alone, so a rerun
    gives the same rows; rows without an id count as id "". Texts that hold a mark, empty and null
    texts stay plain.

    Returns for each row of ``docs``: ``doc_id``, ``units``, ``form`` (``plain``, ``psm`` or ``spm``),
    ``prefix_chars`` and ``middle_chars`` (null if plain), and ``output``.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))),
                   256)
    number = [F.conv(F.substring("_drawn", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), drawn.alias("_drawn"))
    form = F.when((F.col("text") == "") | F.col("text").rlike(_MARKS) | (number[2] % 100 >= 100 - plain),
                  "plain").when(number[3] % 100 < suffix_first, "spm").otherwise("psm")
    cuts = F.arrow_udf(_cuts, "units long, first long, second long")
    cut = rows.select("doc_id", "text", form.alias("form"),
                      cuts("text", number[0], number[1]).alias("cut"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix = F.substring("text", F.lit(1), first)
    middle = F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text"))
    moved = F.col("form") != "plain"
    return cut.select(
        "doc_id", F.col("cut.units").alias("units"), "form",
        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(
            F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(
            F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text")).alias("output"))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text of a row of ``fill_in_middle``, from its output and form alone."""
    part = F.split(output, _MARKS)
    return F.when(F.col(form) == "psm", F.concat(F.get(part, 1), F.get(part, 3), F.get(part, 2))) \
        .when(F.col(form) == "spm", F.concat(F.get(part, 2), F.get(part, 3), F.get(part, 1))) \
        .otherwise(F.col(output))
