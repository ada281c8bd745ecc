"""CSV files, payment deliveries, the briefing and the arrears curve."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lendlake.plans import briefing, payments, survival
from lendlake.sources import csv_files, storage
from lendlake.sources.tables import RAW_SCHEMAS, read_raw


def csv_line(values):
    quoted = lambda v: "" if v is None else '"' + v.replace('"', '""') + '"' if isinstance(v, str) else str(v)
    return ",".join(map(quoted, values))


def test_csv_values_stay_as_they_are_and_bad_lines_are_set_aside(spark):
    texts = ["", None, " padded ", 'say "hi"', "two\nlines\r\nand\rmore", "a,b", "\\", '\\"', "n/a", "#", "é😀", "NULL", '"', "Case"]
    rows = [(k, -k, t) for k, t in enumerate(texts)] + [(3, -3, 'say "hi"')]
    bad = [['n/a', 1, '"x"'], [5, "1.5", '"y, ""z"""']]
    folder, out = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    os.mkdir(f"{folder}/bureau_balance")
    with open(f"{folder}/bureau_balance/part.csv", "w", newline="") as f:
        lines = ["SK_ID_BUREAU,MONTHS_BALANCE,STATUS", *map(csv_line, rows)]
        lines[4:4] = [",".join(map(str, b)) for b in bad]
        f.write("\n".join(lines) + "\n")
    for _ in range(2):
        summary = csv_files.ingest_csv(spark, folder, out, ("bureau_balance",)).first()
    assert tuple(summary) == ("bureau_balance", len(rows), 2, 3 * len(rows) - 1, sum(len(t or "") for _, _, t in rows))
    stored = storage.read_current(spark, f"{out}/tables/bureau_balance")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
    assert {r.line.strip() for r in storage.read_current(spark, f"{out}/quarantine/bureau_balance").collect()} == {",".join(map(str, b)) for b in bad}


def test_csv_with_another_header_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/part.csv", "w") as f:
        f.write("SK_ID_BUREAU,STATUS,MONTHS_BALANCE\n1,\"0\",2\n")
    with pytest.raises(Exception, match="header"):
        csv_files.read_csv(spark, folder, RAW_SCHEMAS["bureau_balance"]).collect()


def test_payments_are_stored_once(spark):
    random.seed(4)
    begin = datetime(2026, 1, 1, 23)
    rows = [(random.randint(1, 3), 1, 1.0, random.randint(1, 4), random.choice([None, math.nan, -5.0]), 1.0, 10.0, None,
             begin + timedelta(hours=random.randint(0, 80))) for _ in range(150)]
    feed, log = spark.createDataFrame(rows, RAW_SCHEMAS["installments_payments"]), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen, want = set(), []
    days = defaultdict(list)
    for r in rows:
        days[r[-1].date()].append(str(r[:-1]))
    for day in sorted(days):
        new = set(days[day]) - seen
        seen |= new
        want.append((day, len(days[day]), len(new), len(days[day]) - len(new), len(seen)))
    for _ in range(2):
        assert [tuple(r) for r in payments.append_deliveries(feed, log).orderBy("delivery_date").collect()] == want
    history = payments.read_history(spark, log)
    first = {}
    for r in rows:
        first[str(r[:-1])] = min(first.get(str(r[:-1]), r[-1]), r[-1])
    assert {str(tuple(r)[:-1]): r.LOAD_TS for r in history.collect()} == first and history.columns == feed.columns


def test_a_backlog_of_deliveries_is_compared_with_the_history_once(spark):
    begin = datetime(2026, 1, 1)
    rows = [(k % 40, 1, 1.0, 1, -5.0, 1.0, 10.0, None, begin + timedelta(hours=6 * k)) for k in range(96)]
    log, jobs = tempfile.mkdtemp(prefix="run-", dir="/tmp"), []
    for last in (8, 24):
        spark.sparkContext.setJobGroup(f"{log}/{last}", "deliveries")
        report = payments.append_deliveries(spark.createDataFrame(rows[:4 * last], RAW_SCHEMAS["installments_payments"]), log)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{log}/{last}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.rows_appended for r in report.orderBy("delivery_date").collect()] == [4] * 10 + [0] * 14
    # Sixteen deliveries against eight: each further one costs a job of its own and no more.
    assert jobs[1] - jobs[0] <= 8 + 6


def test_briefing_holds_its_figures_in_order(spark, sf001):
    rows = {r.topic: r for r in briefing.portfolio_briefing(spark, sf001).collect()}
    assert set(rows) == {"portfolio", "risk_bands", "income", "credit"}
    for r in rows.values():
        assert re.findall(r"-?\$?[\d,]*\d(?:\.\d+)?%?", r.sentence) == r.figures
    applicants = read_raw(spark, sf001, "application_train", ["TARGET"]).count()
    assert rows["portfolio"].figures[0] == f"{applicants:,}" and rows["portfolio"].figures[2].endswith("%")


def test_money_is_written_with_sign_and_cents(spark):
    got = spark.createDataFrame([(-1234.5,), (0.0,), (1e6,), (None,)], "x double").select(briefing.currency_text("x")).collect()
    assert [r[0] for r in got] == ["-$1,234.50", "$0.00", "$1,000,000.00", "not available"]


def test_arrears_curve_matches_step_by_step_version(spark):
    random.seed(6)
    months = [(loan, -m, 7 if random.random() < 0.1 else 0) for loan in range(80) for m in range(random.randint(1, 9)) if random.random() < 0.8]
    kinds = {loan: random.choice(["Cash", "Consumer", "cash"]) for loan in range(5, 90)}
    got = survival.arrears_survival(spark.createDataFrame(months + months[:9], "SK_ID_PREV bigint, MONTHS_BALANCE int, SK_DPD int"),
                                    spark.createDataFrame(list(kinds.items()), "SK_ID_PREV bigint, NAME_CONTRACT_TYPE string")).collect()
    ends = defaultdict(list)
    for loan, kind in kinds.items():
        mine = sorted((m, late) for of, m, late in months if of == loan)
        if mine:
            late = [m for m, dpd in mine if dpd]
            ends[kind].append(((late or [mine[-1][0]])[0] - mine[0][0], bool(late)))
    want = {}
    for kind, loans in ends.items():
        rate = 1.0
        for month in range(max(m for m, _ in loans) + 1):
            risk, new = sum(m >= month for m, _ in loans), sum(m == month and late for m, late in loans)
            rate *= 1 - new / risk
            want[kind, month] = (risk, new, pytest.approx(rate))
    assert {(r[0], r[1]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
