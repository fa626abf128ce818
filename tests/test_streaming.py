"""Streaming jobs on small arrivals built here: late rows, repeats, versions, reloads, restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from funnelchurn.operators import funnel as fn
from funnelchurn.operators import leads as ld
from funnelchurn.sources.schemas import CHURN_SCENARIOS, CLOSED_DEALS, MQL_LEADS
from funnelchurn.sources.tables import _nullable
from funnelchurn.streaming import funnel as sfunnel
from funnelchurn.streaming import leads as sleads

T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def _lead(i, origin, day, cap_days, page="p1"):
    return (f"m{i}", dt.date(2024, 1, day), page, origin, None, T0 + dt.timedelta(days=cap_days))


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, _nullable(schema)).coalesce(1).write.mode("append").parquet(path)


def _run_phases(spark, phases, schema, landing, start):
    for rows in phases:
        _land(spark, rows, schema, landing)
        start().awaitTermination()


LEAD_PHASES = [
    [_lead(1, "Email ", 1, 1), _lead(2, None, 2, 2), _lead(2, None, 2, 2), _lead(3, "", 3, 3)],
    [_lead(1, "social", 1, 0), _lead(4, "EMAIL", 4, 5), _lead(3, "paid", 3, 9)],
    [_lead(5, "referral", 5, 6), _lead(4, "email", 4, 1)],
]


def test_lead_ingest_matches_batch_rule_across_restarts(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "in")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run_phases(spark, LEAD_PHASES, MQL_LEADS, landing,
                lambda: sleads.start_lead_ingest(spark, landing, scratch_dir, ckpt, 1))
    every = [r for p in LEAD_PHASES for r in p]
    batch = ld.earliest_capture(spark.createDataFrame(every, _nullable(MQL_LEADS)))
    stream = sleads.lead_table(spark, scratch_dir)
    assert sorted(stream.collect()) == sorted(batch.select(*stream.columns).collect())
    got = {r.mql_id: r.origin for r in stream.collect()}
    assert got == {"m1": "social", "m2": None, "m3": None, "m4": "email", "m5": "referral"}
    daily = {(r.first_contact_date.day, r.origin): r.leads
             for r in sleads.daily_new_leads(spark, scratch_dir).collect()}
    assert daily == {(1, "social"): 1, (2, "Missing"): 1, (3, "Missing"): 1, (4, "email"): 1,
                     (5, "referral"): 1}
    m = sleads.ingest_metrics(spark, scratch_dir).agg(
        F.sum("input"), F.sum("inserted"), F.sum("replaced"), F.sum("rejected")).first()
    assert tuple(m) == (9, 5, 2, 2)


def test_repeated_batches_and_compaction_change_nothing(spark, scratch_dir):
    schema, tables = _nullable(MQL_LEADS), []
    for name, compact_every, repeats in (("once", 100, 1), ("often", 1, 2), ("some", 2, 2)):
        root = os.path.join(scratch_dir, name)
        for batch_id, rows in enumerate(LEAD_PHASES + [[]]):
            for _ in range(repeats):
                sleads.upsert_leads(spark.createDataFrame(rows, schema), batch_id, root, compact_every)
        tables.append((sorted(sleads.lead_table(spark, root).collect()),
                       sorted(map(tuple, sleads.ingest_metrics(spark, root).collect()))))
    assert tables[0] == tables[1] == tables[2]
    assert tables[0][1] == [(0, 4, 3, 0, 1), (1, 3, 1, 1, 1), (2, 2, 1, 1, 0)]


def _deal(mql, upd_day, sdr=None, sr=None, won=None):
    row = {c: None for c in CLOSED_DEALS.names}
    row.update(mql_id=mql, sdr_id=sdr, sr_id=sr, won_date=won,
               updated_at=T0 + dt.timedelta(days=upd_day))
    return tuple(row[c] for c in CLOSED_DEALS.names)


def test_funnel_counts_stream(spark, scratch_dir):
    lead_in, deal_in = os.path.join(scratch_dir, "l"), os.path.join(scratch_dir, "d")
    ckpt = os.path.join(scratch_dir, "ckpt")
    won = dt.datetime(2024, 2, 1)
    lead_phases = [[_lead(1, "a", 1, 1), _lead(2, "a", 1, 1)], [_lead(3, "b", 2, 2)]]
    deal_phases = [[_deal("m3", 1, sdr="s"), _deal("m1", 1, sdr="s")],
                   [_deal("m1", 5, sdr="s", sr="r", won=won), _deal("m1", 2, sdr="s"),
                    _deal("m9", 1, sdr="s")]]
    for lp, dp in zip(lead_phases, deal_phases):
        _land(spark, lp, MQL_LEADS, lead_in)
        _land(spark, dp, CLOSED_DEALS, deal_in)
        sfunnel.start_funnel_counts(spark, lead_in, deal_in, scratch_dir, ckpt, 1) \
            .awaitTermination()
    leads = ld.earliest_capture(spark.createDataFrame(
        [r for p in lead_phases for r in p], _nullable(MQL_LEADS)))
    deals = ld.latest_version(spark.createDataFrame(
        [r for p in deal_phases for r in p], _nullable(CLOSED_DEALS)))
    batch = fn.funnel_stage_counts(ld.lead_deal_join(leads, deals))
    stream = sfunnel.funnel_counts(spark, scratch_dir)
    assert sorted(stream.collect()) == sorted(batch.collect())
    assert [r.leads for r in stream.orderBy("stage_order").collect()] == [3, 2, 1, 1]


def _sheet(rid, book, row, status, loaded_day, export_day=1):
    return (rid, book, row, status, dt.date(2024, 1, export_day),
            T0 + dt.timedelta(days=loaded_day))


def test_schemas_are_explicit():
    assert "captured_at" in MQL_LEADS.names and "submitted_at" in CHURN_SCENARIOS.names
