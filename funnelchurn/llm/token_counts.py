"""Token counts of whole texts under a byte-level tokenizer.

Such a tokenizer splits a text into pre-tokens and encodes each by itself, so a text's count is the
sum of its pre-tokens' counts. Counts are looked up in two tiers: a broadcast table of the corpus's
most frequent pre-tokens, then a cache in each worker, which encodes what it doesn't know yet. No
pre-token is ever shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: The split that byte-level tokenizers make. It is applied to plain texts only (see _PLAIN), on
#: which the classes of all regular expression libraries agree. The tokenizer splits other texts.
_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\w\s]|_)+|\s+(?!\S)|\s+")
#: Printable ASCII, tabs, line breaks and the letters of Latin-1 and Latin Extended-A.
_PLAIN = re.compile("[\t\n\r\x20-\x7eÀ-ÖØ-öø-ſ]*")
#: The same split for Spark, for the words that make up most of a text.
_FREQUENT = r"( ?\p{L}+| ?[^\s\p{L}\p{N}]+)"


def frequent_pretokens(docs: DataFrame, size: int) -> list[str]:
    """About the ``size`` most frequent pre-tokens of all texts.

    Each task keeps a sketch of bounded size and only the sketches are merged, first within 32 groups
    of tasks, so that no task merges those of all others.
    """
    found = docs.select(
        (F.spark_partition_id() % 32).alias("tasks"),
        F.explode(F.regexp_extract_all("text", F.lit(_FREQUENT), F.lit(1))).alias("piece")
    ).where("length(piece) <= 32")
    sketches = found.groupBy("tasks").agg(
        F.expr(f"approx_top_k_accumulate(piece, {4 * size})").alias("sketch"))
    top = sketches.groupBy(F.lit("all")).agg(F.expr(  # without sketches no row
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {4 * size}), {size})").alias("top"))
    return [item["item"] for row in top.collect() for item in row["top"]]


class PretokenTable(dict):
    """Values by pre-token; unknown ones are computed and kept while they are in use.

    At most twice ``room`` values are kept: when that many are new, older unused ones go.
    """

    def __init__(self, compute: Callable[[str], object], frequent: dict, room: int):
        super().__init__(frequent)
        self._compute, self._frequent, self._room, self._older = compute, frequent, room, {}

    def __missing__(self, piece: str):
        value = self._older.get(piece)
        if value is None:
            value = self._compute(piece)
        if len(piece) <= 64:
            if len(self) >= len(self._frequent) + self._room:
                self._older = dict(self)
                self.clear()
                self.update(self._frequent)
            self[piece] = value
        return value


#: One table for each purpose in a Python worker, kept from one task to the next.
_worker_tables: dict[object, PretokenTable] = {}


def worker_table(key: object, make: Callable[[], PretokenTable]) -> PretokenTable:
    """The worker's table for ``key``; only the latest few keys keep theirs."""
    if key not in _worker_tables:
        while len(_worker_tables) >= 2:
            _worker_tables.pop(next(iter(_worker_tables)))
        _worker_tables[key] = make()
    return _worker_tables[key]


def piece_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """A function that gives the token ids of one pre-token."""
    merge = tokenizer.model.tokenize

    def encode(piece: str) -> list[int]:
        if piece.isascii() and piece.isprintable():  # bytes that stand for themselves, but spaces
            return [token.id for token in merge(piece.replace(" ", "\u0120"))]
        return tokenizer.encode(piece, add_special_tokens=False).ids

    return encode


def splitter(tokenizer: Tokenizer) -> Callable[[str], list[str] | None]:
    """A function that gives a text's pre-tokens, or None if special strings may cut across them."""
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    own = tokenizer.pre_tokenizer.pre_tokenize_str

    def split(text: str) -> list[str] | None:
        if tokenizer.normalizer is not None or any(s in text for s in special):
            return None
        if _PLAIN.fullmatch(text):
            return _SPLIT.findall(text)
        return [text[start:end] for _, (start, end) in own(text)]

    return split


def count_tokens(docs: DataFrame, tokenizer_file: str, table_size: int = 20_000,
                 cache_size: int = 400_000) -> DataFrame:
    """Number of tokens of each row of ``docs(doc_id, text)``; other columns are ignored.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library; the driver reads it.
    Counts are those of encoding the whole text without added special tokens, special strings in
    the text being single tokens. Returns ``doc_id``, ``n_bytes`` and ``n_tokens``; null and empty
    texts have none of either, repeated rows are counted each, an empty table gives an empty result.
    """
    rows = docs.select("doc_id", "text")
    context = docs.sparkSession.sparkContext
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    tokenizer = Tokenizer.from_str(definition)
    pieces = frequent_pretokens(rows, table_size)
    frequent = {p: len(tokenizer.encode(p, add_special_tokens=False)) for p in pieces}
    shared, run = context.broadcast((definition, frequent)), uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Tokenizer.from_str(shared.value[0])
        encode = piece_encoder(own)
        look_up = worker_table(("count", run), lambda: PretokenTable(
            lambda p: len(encode(p)), shared.value[1], cache_size)).__getitem__
        split = splitter(own)
        for batch in batches:
            n = []
            for text in batch.column("text").to_pylist():
                if not text:
                    n.append(0)
                elif (pieces := split(text)) is not None:
                    n.append(sum(map(look_up, pieces)))
                else:
                    n.append(len(own.encode(text, add_special_tokens=False)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), batch.column("n_bytes")],
                ["doc_id", "n_tokens", "n_bytes"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    sized = rows.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return sized.mapInArrow(count, f"doc_id {id_type}, n_tokens long, n_bytes long") \
        .select("doc_id", "n_bytes", "n_tokens")
