"""Streaming funnel stage counts from a lead stream and a deal-version stream.

Both streams are keyed by ``mql_id`` into one streaming aggregate. It keeps whether the lead has arrived and
the newest deal version, and each micro-batch writes what it now holds for the keys that the batch touched.
A newer deal version thus replaces the older one, a deal that arrives before its lead counts once the lead
does, and repeated rows change nothing. The stage counts are taken over the newest row of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from funnelchurn.operators.leads import DEAL_COLUMNS
from funnelchurn.sources.schemas import CLOSED_DEALS, MQL_LEADS
from funnelchurn.sources.tables import _nullable
from funnelchurn.streaming.batchlog import read_log, write_batch

STAGES = ["MQL", "SQL", "Presentation", "Won"]
# Deal version order: updated_at first, then the remaining columns (as in the batch merge).
DEAL_ORDER = ["updated_at"] + [c for c in DEAL_COLUMNS if c not in ("mql_id", "updated_at")]
# The stages after the first are reached when the deal has a value here.
REACHED = ["sdr_id", "sr_id", "won_date"]
CHANGES = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("mql_id", T.StringType())]
                       + [T.StructField(f"in{i}", T.BooleanType()) for i in range(4)])
LOG = "funnel_changes"


def funnel_events(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """One event stream: leads, and deal versions as structs that compare in version order."""
    deal = F.struct(*DEAL_ORDER)
    return deals.select("mql_id", F.lit(False).alias("is_lead"), deal.alias("deal")).unionByName(
        leads.select("mql_id", F.lit(True).alias("is_lead")), allowMissingColumns=True)


def start_funnel_counts(spark: SparkSession, lead_dir: str, deal_dir: str, out_root: str,
                        checkpoint: str, max_files_per_trigger: int | None = None
                        ) -> StreamingQuery:
    def read(path, schema):
        r = spark.readStream.schema(_nullable(schema))
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r.parquet(path)

    events = funnel_events(read(lead_dir, MQL_LEADS), read(deal_dir, CLOSED_DEALS))
    newest = events.groupBy("mql_id").agg(F.max("is_lead").alias("lead"), F.max("deal").alias("deal"))
    changes = newest.where("lead").select("mql_id", F.lit(True).alias("in0"), *[
        F.col("deal")[c].isNotNull().alias(f"in{i}") for i, c in enumerate(REACHED, 1)])

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "*"), out_root, LOG, batch_id)

    return (changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                   .foreachBatch(sink).trigger(availableNow=True).start())


def funnel_counts(spark: SparkSession, out_root: str) -> DataFrame:
    stages = [f"in{i}" for i in range(4)]
    newest = read_log(spark, out_root, LOG, CHANGES).groupBy("mql_id").agg(
        F.max(F.struct("batch_id", *stages)).alias("now"))
    agg = newest.agg(*[F.count_if(F.col("now")[c]).alias(c) for c in stages])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
                              F.col(c).alias("leads")) for i, (s, c) in enumerate(zip(STAGES, stages))])
    return agg.select(F.inline(rows))
