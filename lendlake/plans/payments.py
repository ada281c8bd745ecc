"""The payment history: daily deliveries of instalment payments, each payment stored once.

The history is a log of committed parts, one for each delivery, and is only ever added to.  A delivery's part becomes
visible when its job commits; a job that dies before leaves nothing to read, and a delivery sent again under its date is
left out.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources import storage
from lendlake.sources.tables import read_raw

LANDED = "LOAD_TS"


def read_history(spark: SparkSession, log_dir: str) -> DataFrame | None:
    """All committed payments, or None before the first delivery."""
    parts = storage.committed_snapshots(spark, log_dir)
    return spark.read.parquet(*parts.values()) if parts else None


def new_payments(rows: DataFrame, log_dir: str) -> DataFrame:
    """The different payments of `rows` that the history doesn't hold, with their earliest landing time.

    A payment is a row without its landing time; NULL equals NULL and NaN equals NaN.
    """
    payment = [c for c in rows.columns if c != LANDED]
    new = rows.groupBy(*payment).agg(F.min(LANDED).alias(LANDED))
    history = read_history(rows.sparkSession, log_dir)
    if history is not None:
        known = history.select(*[F.col(c).alias(f"known_{c}") for c in payment])
        new = new.join(known, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in payment], "left_anti")
    return new.select(*rows.columns)


def append_delivery(delivery: DataFrame, log_dir: str, name: str) -> None:
    """Add the payments of a delivery that the history doesn't hold, with their earliest landing time."""
    if not storage.snapshot_exists(delivery.sparkSession, log_dir, name):
        storage.write_snapshot(new_payments(delivery, log_dir), log_dir, name)


def append_deliveries(feed: DataFrame, log_dir: str) -> DataFrame:
    """Append the feed's deliveries, one for each landing date, and report the rows of each.

    A payment belongs to the first delivery that brings it, so one pass over the feed finds what each delivery adds.  That
    is set down by date; the deliveries are then committed one after the other, each reading its own rows alone.
    """
    spark = feed.sparkSession
    day = F.to_date(LANDED).alias("delivery_date")
    received = feed.groupBy(day).agg(F.count(F.lit(1)).alias("rows_received"))
    stored = [datetime.date.fromisoformat(name) for name in storage.committed_snapshots(spark, log_dir)]
    days = [r.delivery_date for r in received.select("delivery_date").orderBy("delivery_date").toLocalIterator()]
    missing = sorted(set(days) - set(stored))
    if missing:
        late = feed.filter(~F.to_date(LANDED).isin(stored)) if stored else feed
        by_day = new_payments(late, log_dir).select("*", day).repartitionByRange(LANDED, feed.columns[0])
        found = spark.read.schema(by_day.schema).parquet(storage.write_snapshot(by_day, f"{log_dir}/found", partition_by=("delivery_date",)))
        for date in missing:
            storage.write_snapshot(found.filter(F.col("delivery_date") == date).select(*feed.columns), log_dir, date.isoformat())
    history = read_history(spark, log_dir)
    stored = (feed.limit(0) if history is None else history).groupBy(day).agg(F.count(F.lit(1)).alias("rows_appended"))
    appended = F.coalesce("rows_appended", F.lit(0).cast("bigint"))
    # One row for each day.
    upto = Window.orderBy("delivery_date")
    return received.join(stored, "delivery_date", "left").select(
        "delivery_date", "rows_received", appended.alias("rows_appended"), (F.col("rows_received") - appended).alias("rows_repeated"),
        F.sum(appended).over(upto).alias("history_rows"))


def payment_history_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment history of the instalment feed, delivery by delivery."""
    log = storage.warehouse(spark, "payment_history", storage.new_run_id())
    return append_deliveries(read_raw(spark, data_dir, "installments_payments"), log)
