"""Incremental refresh of per-applicant payment counters from the instalment feed.

The feed is a folder that receives Parquet files in landing order.  A Structured
Streaming query reads it with the declared schema and, for every micro-batch,
merges the batch's partial counters into a state table keyed by applicant:

    state(b) = merge(state(b - 1), partial(batch b))

Each state version is written as one snapshot named by its batch id, so the
write of a batch is atomic (the job commit marker) and idempotent: when a
restarted query replays a batch whose state version is already committed, the
batch is skipped.  The streaming checkpoint records which files each batch
read, so a stop and restart neither loses nor double-counts rows.

The state holds counters (rows, late rows, paid amount) per applicant and the
distinct (applicant, prior application) pairs, so the distinct contract count
stays exact across batches.  Every row of the feed counts once per delivery,
like the batch summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.plans.history import payment_delay
from lendlake.sources import storage
from lendlake.sources.tables import RAW_SCHEMAS, nan_to_null

# Paid amounts are summed as DECIMAL so that the total does not depend on how rows fall into batches.
MONEY = "decimal(38,6)"
STATE_SCHEMA = ("sk_id_curr bigint, sk_id_prev bigint, instalment_count bigint, late_count bigint, "
                f"total_payment_amount {MONEY}")


def batch_id_name(batch_id: int) -> str:
    return f"{batch_id:012d}"


def partial_state(batch: DataFrame) -> DataFrame:
    """Counter rows (sk_id_prev NULL) and distinct pair rows (counters NULL) of one batch."""
    counters = batch.groupBy(F.col("SK_ID_CURR").alias("sk_id_curr")).agg(
        F.count(F.lit(1)).alias("instalment_count"),
        F.count(F.when(payment_delay() > 0, 1)).alias("late_count"),
        F.coalesce(F.sum(nan_to_null(F.col("AMT_PAYMENT")).cast(MONEY)), F.lit(0).cast(MONEY)).cast(MONEY).alias(
            "total_payment_amount"),
    ).select("sk_id_curr", F.lit(None).cast("bigint").alias("sk_id_prev"), "instalment_count", "late_count",
             "total_payment_amount")
    pairs = batch.filter(F.col("SK_ID_PREV").isNotNull()).select(
        F.col("SK_ID_CURR").alias("sk_id_curr"), F.col("SK_ID_PREV").alias("sk_id_prev")
    ).distinct().select("sk_id_curr", "sk_id_prev", F.lit(None).cast("bigint").alias("instalment_count"),
                        F.lit(None).cast("bigint").alias("late_count"),
                        F.lit(None).cast(MONEY).alias("total_payment_amount"))
    return counters.unionByName(pairs)


def merge_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum counters per applicant and union the distinct pairs (one aggregate keyed by applicant)."""
    both = a.unionByName(b)
    counters = both.filter(F.col("sk_id_prev").isNull()).groupBy("sk_id_curr").agg(
        F.sum("instalment_count").alias("instalment_count"), F.sum("late_count").alias("late_count"),
        F.sum("total_payment_amount").cast(MONEY).alias("total_payment_amount"),
    ).select("sk_id_curr", F.lit(None).cast("bigint").alias("sk_id_prev"), "instalment_count", "late_count",
             "total_payment_amount")
    pairs = both.filter(F.col("sk_id_prev").isNotNull()).select("sk_id_curr", "sk_id_prev").distinct().select(
        "sk_id_curr", "sk_id_prev", F.lit(None).cast("bigint").alias("instalment_count"),
        F.lit(None).cast("bigint").alias("late_count"), F.lit(None).cast(MONEY).alias("total_payment_amount"))
    return counters.unionByName(pairs)


def counters_view(state: DataFrame) -> DataFrame:
    """The per-applicant result of a state version."""
    counters = state.filter(F.col("sk_id_prev").isNull()).select(
        "sk_id_curr", "instalment_count", "late_count", "total_payment_amount")
    contracts = state.filter(F.col("sk_id_prev").isNotNull()).groupBy("sk_id_curr").agg(
        F.count(F.lit(1)).alias("contract_count"))
    return counters.join(contracts, "sk_id_curr", "left").select(
        "sk_id_curr", "instalment_count", "late_count",
        (F.col("late_count") / F.col("instalment_count")).alias("late_payment_ratio"),
        F.col("total_payment_amount").cast("double").alias("total_payment_amount"),
        F.coalesce("contract_count", F.lit(0)).cast("bigint").alias("contract_count"),
    )


class StateTable:
    """Versioned state table in a shared folder; version = micro-batch id."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        self.state_dir = state_dir

    def previous(self, batch_id: int) -> DataFrame:
        path = storage.latest_snapshot(self.spark, self.state_dir, before=batch_id_name(batch_id))
        if path is None:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return self.spark.read.parquet(path)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the state, once: a replayed batch id is skipped."""
        name = batch_id_name(batch_id)
        if storage.snapshot_exists(self.spark, self.state_dir, name):
            return
        merged = merge_states(self.previous(batch_id), partial_state(batch))
        storage.write_snapshot(merged, self.state_dir, run_id=name)

    def current(self) -> DataFrame:
        path = storage.latest_snapshot(self.spark, self.state_dir)
        if path is None:
            return counters_view(self.spark.createDataFrame([], STATE_SCHEMA))
        return counters_view(self.spark.read.parquet(path))


def run_refresh(spark: SparkSession, feed_dir: str, state_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Process every file that has landed in `feed_dir` since the last run, then return the current counters."""
    table = StateTable(spark, state_dir)
    stream = (
        spark.readStream.schema(RAW_SCHEMAS["installments_payments"])
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(feed_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda df, bid: table.apply_batch(df, bid))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.current()


def batch_counters(inst: DataFrame) -> DataFrame:
    """The same counters computed in one batch aggregate over the whole feed (for reconciliation)."""
    return counters_view(partial_state(inst))
