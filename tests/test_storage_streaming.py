"""Stored-table snapshots, keyed upsert, and the restartable instalment refresh stream."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lendlake.plans import scoring
from lendlake.sources import storage
from lendlake.streaming import instalment_refresh as IR


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_replace_keeps_only_newest_committed_snapshot(spark):
    table = f"{scratch()}/t"
    storage.replace_table(spark.createDataFrame([(1,)], "x int"), table)
    storage.replace_table(spark.createDataFrame([(2,), (3,)], "x int"), table)
    # an attempt that died before committing leaves a folder without a success marker
    os.makedirs(f"{table}/{storage.SNAPSHOT}=99999999999999999999-dead.00000000")
    assert sorted(r.x for r in storage.read_current(spark, table).collect()) == [2, 3]
    assert len(storage.committed_snapshots(spark, table)) == 2


def test_upsert_newest_wins_and_is_idempotent(spark):
    base = spark.createDataFrame([(1, 0.1, 10.0, "Low"), (2, 0.5, 50.0, "Medium")], ",".join(
        ["sk_id_curr bigint", "default_probability double", "risk_score double", "risk_band string"]))
    batch = scoring.rescore(spark.createDataFrame([(2, 0.7), (3, None)], "sk_id_curr bigint, default_probability double"))
    once = scoring.upsert(base, batch)
    twice = scoring.upsert(once, batch)
    rows = {r.sk_id_curr: (r.default_probability, r.risk_band) for r in twice.collect()}
    assert rows == {1: (0.1, "Low"), 2: (0.7, "High"), 3: (None, "Medium")}
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_a_key_repeated_in_the_batch_gives_one_row(spark):
    kind = "sk_id_curr bigint, default_probability double, risk_band string"
    base = spark.createDataFrame([(1, 0.1, "Low"), (2, 0.2, "Low")], kind)
    batch = [(2, 0.7, "High"), (2, 0.7, "High"), (2, 0.4, "Medium"), (3, None, None), (3, 0.5, "Medium")]
    for rows in (batch, batch[::-1]):
        out = scoring.upsert(base, spark.createDataFrame(rows, kind)).collect()
        assert sorted(map(tuple, out)) == [(1, 0.1, "Low"), (2, 0.7, "High"), (3, 0.5, "Medium")]


def _feed_rows(spark, rows):
    return spark.createDataFrame(rows, IR.RAW_SCHEMAS["installments_payments"])


def test_refresh_with_restart_equals_batch(spark):
    root = scratch()
    feed, state, ckpt = f"{root}/feed", f"{root}/state", f"{root}/ckpt"
    ts = F.to_timestamp_ntz(F.lit("2026-01-01 00:00:00"))
    # made-up instalment rows: a repeated delivery, an unpaid row, a late row and an unknown applicant
    files = [
        [(10, 1, 1.0, 1, -30.0, -31.0, 100.0, 100.0), (10, 1, 1.0, 1, -30.0, -31.0, 100.0, 100.0)],
        [(11, 1, 1.0, 2, -20.0, None, 50.0, None), (12, 2, 1.0, 1, -10.0, -5.0, 70.0, 60.005)],
        [(13, 3, 1.0, 1, -5.0, -5.0, 10.0, 10.0), (11, 4, 1.0, 3, -1.0, 2.0, 20.0, 20.0)],
    ]
    frames = []
    for i, rows in enumerate(files):
        df = _feed_rows(spark, [(*r[:2], r[2], r[3], r[4], r[5], r[6], r[7], None) for r in [
            (prev, curr, ver, num, due, paid, inst, pay) for prev, curr, ver, num, due, paid, inst, pay in rows]])
        df = df.withColumn("LOAD_TS", ts)
        frames.append(df)
        df.coalesce(1).write.parquet(f"{feed}/landed-{i:04d}")
        if i == 1:
            IR.run_refresh(spark, f"{feed}/*/*.parquet", state, ckpt)
    final = IR.run_refresh(spark, f"{feed}/*/*.parquet", state, ckpt)
    again = IR.run_refresh(spark, f"{feed}/*/*.parquet", state, ckpt)
    whole = frames[0].unionByName(frames[1]).unionByName(frames[2])
    batch = IR.batch_counters(whole)
    assert final.exceptAll(batch).isEmpty() and batch.exceptAll(final).isEmpty()
    assert again.exceptAll(final).isEmpty()
    rows = {r.sk_id_curr: r for r in final.collect()}
    assert (rows[1].instalment_count, rows[1].late_count, rows[1].contract_count) == (3, 0, 2)
    assert (rows[2].late_count, rows[2].total_payment_amount) == (1, 60.005)
