"""How long it takes until a followed account follows back, kept up to date over the event stream.

A follow ``a -> b`` is returned by the earliest later follow ``b -> a`` within
a limit.  Events arrive in the order of their ingest time but may be up to
``MAX_LAG`` older or newer than that, so the newest ingest time gives a horizon
before which nothing can happen any more.  A return at or before the horizon
is settled and written for good.  Follows too old to be returned by any later event are forgotten.

Each micro-batch writes settled returns and follows still open in one commit, to a folder
of its own, so that a batch repeated after a stop replaces its earlier attempt.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgeflow.functions.events import FOLLOW, clean_action
from edgeflow.streaming.events import committed_batches, dedup_batch, read_batches, run_stream

MAX_LAG = dt.timedelta(days=5)
RETURN_WITHIN = dt.timedelta(days=7)
RETURN_SCHEMA = "event_id bigint, src bigint, dst bigint, followed_at timestamp_ntz, returned_at timestamp_ntz, settled boolean"

# DuckDB over ``follow_events``: every follow that was returned within seven days.
FOLLOW_RETURNS_SQL = r"""
WITH ev AS (SELECT event_id, min((ingest_time, event_time, src, dst)) AS r FROM follow_events
            WHERE dst <> src AND lower(trim(action, ' \t\n\r')) = 'follow'
            AND event_time BETWEEN ingest_time - INTERVAL 5 DAY AND ingest_time + INTERVAL 5 DAY GROUP BY 1),
f AS (SELECT event_id, r[2] AS t, r[3] AS src, r[4] AS dst FROM ev)
SELECT a.event_id, a.src, a.dst, a.t AS followed_at, min(b.t) AS returned_at, epoch_us(min(b.t) - a.t) / 1e6 AS delay_seconds
FROM f a JOIN f b ON a.src = b.dst AND a.dst = b.src AND b.t > a.t AND b.t <= a.t + INTERVAL 7 DAY GROUP BY a.event_id, a.src, a.dst, a.t
"""


def with_returns(follows: DataFrame, within: dt.timedelta = RETURN_WITHIN) -> DataFrame:
    """Add ``returned_at``, the time of the earliest later follow in the other direction, or null.

    One running minimum per direction and pair of accounts finds it, whatever the number of repeated follows.
    """
    micros = F.unix_micros(F.col("followed_at").cast("timestamp"))
    upward = F.col("src") < F.col("dst")
    pair = Window.partitionBy(F.least("src", "dst"), F.greatest("src", "dst"))
    later = pair.orderBy(micros.desc()).rangeBetween(Window.unboundedPreceding, -1)
    next_up, next_down = (F.min(F.when(side, F.col("followed_at"))).over(later) for side in (upward, ~upward))
    found = follows.withColumn("returned_at", F.when(upward, next_down).otherwise(next_up))
    in_time = F.col("returned_at") <= F.col("followed_at") + F.lit(within)
    return found.withColumn("returned_at", F.when(in_time, F.col("returned_at")))


def _return_batch(table: str, within: dt.timedelta):
    write_new = dedup_batch(f"{table}/events")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_new(batch, batch_id)
        new = spark.read.parquet(f"{table}/events/batch={batch_id}")
        newest = new.agg(F.max("first_ingest_time")).first()[0]
        follows = new.select("event_id", "src", "dst", F.col("event_time").alias("followed_at"))
        earlier = [b for b in committed_batches(spark, f"{table}/returns") if b < batch_id]
        if earlier:
            still_open = spark.read.parquet(f"{table}/returns/batch={earlier[-1]}").where("not settled")
            follows = follows.unionByName(still_open.select(follows.columns))
        horizon = F.lit(newest - MAX_LAG if newest else None).cast("timestamp_ntz")
        settled = F.coalesce(F.col("returned_at") <= horizon, F.lit(False))
        forgotten = F.coalesce(F.col("followed_at") + F.lit(within) < horizon, F.lit(False))
        found = with_returns(follows, within).withColumn("settled", settled)
        found.where(F.col("settled") | ~forgotten).write.mode("overwrite").parquet(f"{table}/returns/batch={batch_id}")

    return write


def run_follow_returns(stream: DataFrame, table: str, checkpoint: str, within: dt.timedelta = RETURN_WITHIN, once: bool = True):
    """Keep returned follows in ``table``; read them with :func:`read_follow_returns`."""
    lag = F.lit(MAX_LAG)
    on_time = F.col("event_time").between(F.col("ingest_time") - lag, F.col("ingest_time") + lag)
    follows = stream.where((F.col("dst") != F.col("src")) & (clean_action(F.col("action")) == FOLLOW) & on_time)
    return run_stream(follows.writeStream.foreachBatch(_return_batch(table, within)), checkpoint, once)


def read_follow_returns(spark: SparkSession, table: str) -> DataFrame:
    """Returned follows so far: settled ones, and those whose return an even earlier one might still replace."""
    rows = read_batches(spark, f"{table}/returns", RETURN_SCHEMA).where("settled")
    batches = committed_batches(spark, f"{table}/returns")
    if batches:
        last = spark.read.parquet(f"{table}/returns/batch={batches[-1]}")
        rows = rows.unionByName(last.where("not settled and returned_at is not null"))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in ("returned_at", "followed_at")]
    return rows.drop("settled").withColumn("delay_seconds", (micros[0] - micros[1]) / 1e6)
