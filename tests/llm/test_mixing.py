"""Mixing: targets against a step-by-step version, positions against the schedules."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lendlake.llm import mixing


def poured(sizes, weights, total, passes):
    """Targets by sharing the excess again and again."""
    target, free = dict.fromkeys(sizes, 0.0), {s for s in sizes if weights[s]}
    while free:
        rest = total - sum(target[s] for s in sizes if s not in free)
        share = {s: rest * weights[s] / sum(weights[o] for o in free) for s in free}
        above = {s for s in free if share[s] > passes * sizes[s]}
        if not above:
            return target | share
        target |= {s: passes * sizes[s] for s in above}
        free -= above
    return target


def test_targets_match_step_by_step_sharing(spark):
    random.seed(1)
    for trial in range(6):
        sizes = {f"s{k}": random.choice([0, 5, 100, random.randint(1, 10_000)]) for k in range(12)}
        weights = {s: float(random.choice([0, 1, 2, 3])) if trial else 1.0 for s in sizes}
        rows = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source_key string, source_size bigint, weight double")
        got = {r.source_key: r.target for r in mixing.plan_targets(rows, 150, 2).collect()}
        assert got == pytest.approx(poured(sizes, weights, 1.5 * sum(sizes.values()), 2), abs=1e-6)


@pytest.fixture(scope="module")
def mixed(spark):
    random.seed(2)
    rows = [(k if k % 7 else None, " \n".join(["w"] * random.randint(0, 30)), random.choice(["a", "a", "a", "b", None]), k, k) for k in range(900)]
    rows += [(5000, None, "b", 0, 0), (5001, "x y", "idle", 0, 0), (5002, "x " * 3000, "b", 0, 0), (5003, "twin", "b", 1, 1), (5003, "twin", "b", 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, piece int, target int").repartition(4)
    knots = {"a": [(0.0, 3.0), (0.5, 3.0), (1.0, 0.0)], "b": [(0.0, 0.0), (1.0, 1.0)], None: [(0.0, 1.0), (1.0, 1.0)]}
    schedules = spark.createDataFrame(list(knots.items()), f"source string, schedule {mixing.SCHEDULE}")
    return docs, mixing.mix_sources(docs, schedules, percent=60).cache()


def test_sources_reach_their_targets(mixed):
    docs, out = mixed
    assert out.count() == docs.count() and out.filter("taken > 2 * size").count() == 0
    by_source = {r.source: r for r in out.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target"),
                                                               F.first("source_size").alias("source_size")).collect()}
    sizes = {s: r["size"] for s, r in by_source.items()}
    want = poured(sizes, {"a": 2.25, "b": 0.5, None: 1.0, "idle": 0.0}, 0.6 * sum(sizes.values()), 2)
    for s, r in by_source.items():
        assert r.target == pytest.approx(want[s]) and r.source_size == r["size"] and abs(r.taken - r.target) <= 1
    assert {r.text for r in out.filter("taken = 0 and source = 'idle'").collect()} == {"x y"}


def test_positions_follow_the_schedules(mixed):
    reads = mixing.training_reads(mixed[1]).collect()
    positions = [r.position for r in reads]
    assert positions == sorted(positions) and 0 <= positions[0] and positions[-1] <= 1
    taken = lambda source, upto: sum(r.words for r in reads if r.source == source and r.position <= upto)
    for source, share in (("a", lambda t: 3 * t if t <= 0.5 else 1.5 + 3 * (t - 0.5) - 3 * (t - 0.5) ** 2), (None, lambda t: t)):
        for t in (0.25, 0.5, 0.8):
            assert taken(source, t) / taken(source, 1) == pytest.approx(share(t) / share(1), abs=0.02)


def test_no_documents(spark, no_docs):
    schedules = spark.createDataFrame([("s", [(0.0, 1.0), (1.0, 1.0)])], f"source string, schedule {mixing.SCHEDULE}")
    assert mixing.mix_sources(no_docs, schedules).count() == 0


def test_job_repeats_its_result(spark, sf001):
    one, two = (mixing.document_mix(spark, sf001).toPandas().sort_values("doc_id", ignore_index=True) for _ in range(2))
    assert one.equals(two) and abs(one.taken.sum() / one["size"].sum() - 1.5) < 1e-3
