"""Tell most rows whose text isn't in a table from the others, without shuffling any text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of the bitmap of listed texts: 8 MiB for any number of documents.
_FILTER_BITS = 1 << 26


def with_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """``rows`` with a column ``listed``: true where ``text_hash`` is among those of ``listed``, and for few others.

    Hashes are looked up in a bitmap of fixed size, in pieces of 32,768 bits.
    """
    slot = F.pmod("text_hash", F.lit(_FILTER_BITS)) + 1
    bits = listed.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    at = F.bitmap_bit_position(slot).cast("int")
    byte = F.conv(F.hex(F.substring("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0, F.lit(False))
    return rows.withColumn("piece", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "piece", "left").select(
        *[F.col(f"`{c}`") for c in rows.columns], found.alias("listed"))
