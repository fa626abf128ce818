"""Streaming lead ingest: an upsert into a lead table that keeps each lead's earliest capture.

Each micro-batch is reduced to one row per lead and compared with the table as it was before. Only rows that
are new or replace a later capture are written, and the number of rows read, inserted, replaced and rejected
is counted. Batches are numbered, so one that is repeated after a restart overwrites nothing and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from funnelchurn.operators.leads import earliest_capture
from funnelchurn.sources.schemas import MQL_LEADS
from funnelchurn.sources.tables import _nullable
from funnelchurn.streaming.batchlog import CompactedLog

METRICS = "batch_id bigint, input bigint, inserted bigint, replaced bigint, rejected bigint"


def _leads(spark: SparkSession, out_root: str) -> CompactedLog:
    return CompactedLog(spark, out_root, "leads", _nullable(MQL_LEADS))


def _metrics(spark: SparkSession, out_root: str) -> CompactedLog:
    return CompactedLog(spark, out_root, "ingest_metrics", METRICS)


def upsert_leads(batch: DataFrame, batch_id: int, out_root: str, compact_every: int = 10) -> None:
    """Merge one batch of raw lead rows into the lead table below ``out_root``.

    The new rows are few beside the table, so the table is joined to them before anything is grouped.
    Every ``compact_every`` batches the table is written anew with one row per lead.
    """
    spark = batch.sparkSession
    leads, metrics = _leads(spark, out_root), _metrics(spark, out_root)
    new = earliest_capture(batch)
    old = leads.rows(before=batch_id).join(new.select("mql_id"), "mql_id").groupBy("mql_id").agg(
        F.min("captured_at").alias("_old"))
    merged = new.join(old, "mql_id", "left").persist()
    try:
        changed = merged.where("_old IS NULL OR captured_at < _old")
        leads.append(changed.select(MQL_LEADS.names), batch_id)
        counts = merged.agg(F.lit(batch.count()).alias("input"), F.count_if(F.col("_old").isNull()).alias("inserted"),
                            F.count_if(F.col("captured_at") < F.col("_old")).alias("replaced"))
        metrics.append(counts.where("input > 0").select(
            F.lit(batch_id).cast("bigint").alias("batch_id"), "input", "inserted", "replaced",
            (F.col("input") - F.col("inserted") - F.col("replaced")).alias("rejected")), batch_id)
    finally:
        merged.unpersist()
    if batch_id % compact_every == compact_every - 1:
        leads.compact(earliest_capture(leads.rows()), batch_id)
        metrics.compact(metrics.rows().coalesce(1), batch_id)


def start_lead_ingest(spark: SparkSession, source_dir: str, out_root: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True,
                      compact_every: int = 10) -> StreamingQuery:
    """Start the ingest over Parquet files arriving in ``source_dir`` (explicit schema)."""
    reader = spark.readStream.schema(_nullable(MQL_LEADS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source_dir).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, batch_id: upsert_leads(batch, batch_id, out_root, compact_every))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def lead_table(spark: SparkSession, out_root: str) -> DataFrame:
    """The keyed lead table: one row per lead."""
    return earliest_capture(_leads(spark, out_root).rows())


def ingest_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """Per batch that brought rows: rows read, leads inserted, leads replaced, rows rejected."""
    return _metrics(spark, out_root).rows()


def daily_new_leads(spark: SparkSession, out_root: str, missing: str = "Missing") -> DataFrame:
    """Distinct leads per first contact day and source."""
    return lead_table(spark, out_root).groupBy(
        "first_contact_date", F.coalesce("origin", F.lit(missing)).alias("origin")).agg(
        F.count("*").alias("leads"))
