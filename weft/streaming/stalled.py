"""Crawl tasks that were queued and never heard of again, reported while the scheduler log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weft.session import cut_lineage, work_dir
from weft.sources.tables import schema_of
from weft.streaming.jobs import OUTCOME_WITHIN_S, drop_late, outcome_pairs, read_in_order, run_batches, stored, write_batch

LATENESS_H = 6
# After so long no outcome in time can still arrive without being late.
SETTLED_AFTER = f"INTERVAL {LATENESS_H * 3600 + OUTCOME_WITHIN_S} SECONDS"


def stalled_urls_stream(spark: SparkSession, base: str) -> DataFrame:
    """Each queued task without an outcome within an hour, once no such outcome can follow.

    Between batches only events younger than that are kept. They are written to one of two folders in
    turn, so a batch that is repeated after a failure still finds the events of the one before.
    """
    root = work_dir(spark, "stalled_urls_stream", base)
    reports, largest, waiting = f"{root}/reports", f"{root}/largest", f"{root}/waiting"
    schema = schema_of("frontier_events")
    report = T.StructType.fromDDL("queued_id bigint, url string, host string, worker string, attempt int, queued_at timestamp")
    queued, outcome = F.col("kind") == "queued", F.col("kind").isin("fetched", "failed")

    def step(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = drop_late(batch, batch_id, "at", f"{LATENESS_H} HOURS", largest).where(queued | outcome).select(*schema.names)
        before = stored(session, waiting, T.StructType([*schema, T.StructField("as_of", T.LongType())]))
        events = cut_lineage(before.where(F.col("as_of") == batch_id - 1).drop("as_of").unionByName(new).dropDuplicates(["event_id"]))
        newest = stored(session, largest, T.StructType([T.StructField("largest", T.TimestampType())]), before=batch_id + 1).agg(F.max("largest")).first()[0]
        settled = F.coalesce(F.col("at") < F.lit(newest).cast("timestamp") - F.expr(SETTLED_AFTER), F.lit(False))
        tasks = events.where(queued & settled)
        heard_of = outcome_pairs(tasks, events.where(outcome)).select(F.col("queued_id").alias("event_id"))
        stalled = tasks.join(heard_of, "event_id", "left_anti")
        write_batch(stalled.select(F.col("event_id").alias("queued_id"), "url", "host", "worker", "attempt", F.col("at").alias("queued_at")), batch_id, reports)
        write_batch(events.where(~settled).withColumn("as_of", F.lit(batch_id).cast("long")), batch_id % 2, waiting)

    run_batches(read_in_order(spark, base, "frontier_events"), step, root)
    return stored(spark, reports, report)
