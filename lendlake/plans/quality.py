"""Profiling, data-quality checks, ingestion and inventory of the raw lending tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.columns import EMPLOYMENT_SENTINEL
from lendlake.operators import profile as P
from lendlake.sources import storage
from lendlake.sources.tables import LENDING_TABLES, finite_or_null, read_clean, read_raw, read_stored, table_path, union_all

# Tables holding each key column, for key and reference checks.
KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "application_train": ("SK_ID_CURR",),
    "application_test": ("SK_ID_CURR",),
    "bureau": ("SK_ID_CURR", "SK_ID_BUREAU"),
    "bureau_balance": ("SK_ID_BUREAU",),
    "previous_application": ("SK_ID_CURR", "SK_ID_PREV"),
    "pos_cash_balance": ("SK_ID_CURR", "SK_ID_PREV"),
    "credit_card_balance": ("SK_ID_CURR", "SK_ID_PREV"),
    "installments_payments": ("SK_ID_CURR", "SK_ID_PREV"),
}

# Value domains: labels, contract statuses, bureau statuses and monthly status codes as stored.
TARGET_VALUES = (0, 1)
PREV_STATUSES = ("Approved", "Canceled", "Refused", "Unused offer")
BUREAU_ACTIVE_VALUES = ("Active", "Closed", "Sold", "Bad debt")
BALANCE_STATUSES = ("0", "1", "2", "3", "4", "5", "C", "X")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.missing_profile(read_raw(spark, data_dir, "application_train"))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.numeric_profile(read_raw(spark, data_dir, "application_train")).orderBy("column_name")


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_numeric_profile(read_raw(spark, data_dir, "installments_payments")).orderBy("column_name")


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.category_profile(read_raw(spark, data_dir, "application_train"))


def non_finite_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = [t for t in LENDING_TABLES if t != "bureau_balance"]
    return union_all([P.non_finite_counts(read_raw(spark, data_dir, t), t) for t in tables]).orderBy(
        "table_name", "column_name"
    )


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.constant_columns(read_raw(spark, data_dir, "application_train")).orderBy("column_name")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all([P.duplicate_row_counts(read_raw(spark, data_dir, t), t) for t in LENDING_TABLES])


def key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        P.key_counts(read_raw(spark, data_dir, t, [k]), t, k)
        for t, keys in KEY_COLUMNS.items() for k in keys
    ]
    return union_all(parts)


def domain_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of the value rules of the raw tables, one row per rule."""
    app = read_clean(spark, data_dir, "application_train", ["TARGET", "AMT_INCOME_TOTAL"])
    prev = read_clean(spark, data_dir, "previous_application", ["NAME_CONTRACT_STATUS", "AMT_DOWN_PAYMENT"])
    bureau = read_clean(spark, data_dir, "bureau", ["CREDIT_ACTIVE", "AMT_CREDIT_SUM_DEBT"])
    balance = read_raw(spark, data_dir, "bureau_balance", ["STATUS"])

    def outside(c: str, values) -> F.Column:
        return ~F.col(c).isin(*values)

    return union_all([
        P.rule_violations(app, {
            "target_binary": F.col("TARGET").isNull() | outside("TARGET", TARGET_VALUES),
            "income_positive": F.col("AMT_INCOME_TOTAL").isNull() | (F.col("AMT_INCOME_TOTAL") <= 0),
        }),
        P.rule_violations(prev, {
            "prev_status_known": outside("NAME_CONTRACT_STATUS", PREV_STATUSES),
            "down_payment_non_negative": F.col("AMT_DOWN_PAYMENT") < 0,
        }),
        P.rule_violations(bureau, {
            "bureau_active_known": outside("CREDIT_ACTIVE", BUREAU_ACTIVE_VALUES),
            "debt_non_negative": F.col("AMT_CREDIT_SUM_DEBT") < 0,
        }),
        P.rule_violations(balance, {"balance_status_known": outside("STATUS", BALANCE_STATUSES)}),
    ])


def sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prevalence of the unknown-employment sentinel by income type, over labelled and unlabelled applicants."""
    cols = ["NAME_INCOME_TYPE", "DAYS_EMPLOYED"]
    both = read_raw(spark, data_dir, "application_train", cols).unionByName(
        read_raw(spark, data_dir, "application_test", cols))
    return both.groupBy(F.col("NAME_INCOME_TYPE").alias("name_income_type")).agg(
        F.count(F.lit(1)).alias("applicants"),
        F.count(F.when(F.col("DAYS_EMPLOYED") == EMPLOYMENT_SENTINEL, 1)).alias("sentinel_count"),
        F.max("DAYS_EMPLOYED").alias("max_days_employed"),
    ).orderBy("name_income_type")


def train_test_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the labelled and unlabelled tables side by side (case-insensitive), with both row counts."""
    train = read_stored(spark, data_dir, "application_train")
    test = read_stored(spark, data_dir, "application_test")
    tr = {c.lower(): c for c in train.columns}
    te = {c.lower(): c for c in test.columns}
    names = list(tr.values()) + [c for k, c in te.items() if k not in tr]
    rows = [(c, c.lower() in tr, c.lower() in te) for c in names]
    cols = spark.createDataFrame(rows, "column_name string, in_train boolean, in_test boolean")
    n_train = train.agg(F.count(F.lit(1))).scalar()
    n_test = test.agg(F.count(F.lit(1))).scalar()
    return cols.select("*", n_train.alias("train_rows"), n_test.alias("test_rows"))


def schema_check(actual: DataFrame, expected: list[str], key: str) -> DataFrame:
    """Compare a table's ordered columns with the expected list, then check the key is unique and not NULL."""
    spark = actual.sparkSession
    act = actual.columns
    exp_l = [e.lower() for e in expected]
    act_l = [a.lower() for a in act]
    rows = []
    for i, e in enumerate(expected):
        a = act[i] if i < len(act) else None
        if a is not None and a.lower() == e.lower():
            status = "ok"
        elif e.lower() not in act_l:
            status = "missing"
        else:
            status = "moved"
        rows.append((i + 1, e, a, status))
    extra_pos = len(expected)
    for i, a in enumerate(act):
        if a.lower() not in exp_l:
            extra_pos += 1
            rows.append((extra_pos, None, a, "extra"))
    # positions past the expected list whose actual name is expected elsewhere
    for i, a in enumerate(act):
        if i >= len(expected) and a.lower() in exp_l:
            extra_pos += 1
            rows.append((extra_pos, None, a, "moved"))
    listing = spark.createDataFrame(rows, "position int, expected_name string, actual_name string, status string")
    k = actual.agg(F.count(F.lit(1)).alias("n"), F.count(key).alias("nn"), F.count_distinct(key).alias("nd"))
    ok = (F.col("n") == F.col("nn")) & (F.col("nn") == F.col("nd"))
    key_state = F.when(ok, "ok").otherwise("duplicate")
    keys = k.select(F.lit(0).alias("position"), key_state.alias("expected_name"), key_state.alias("actual_name"),
                    F.lit("keys").alias("status"))
    return listing.unionByName(keys).orderBy("position")


def feature_table_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the unlabelled application table carries exactly the labelled table's feature columns."""
    expected = [c for c in read_stored(spark, data_dir, "application_train").columns if c != "TARGET"]
    return schema_check(read_stored(spark, data_dir, "application_test"), expected, "SK_ID_CURR")


def dataset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, columns, whether it carries the applicant key, and its first eight column names."""
    parts = []
    for t in LENDING_TABLES:
        df = read_stored(spark, data_dir, t)
        cols = df.columns
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count", F.lit(len(cols)).alias("column_count"),
            F.lit("SK_ID_CURR" in cols).alias("has_applicant_key"),
            F.array(*[F.lit(c) for c in cols[:8]]).alias("first_columns"),
        ))
    return union_all(parts)


def table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: whether its file exists, can be read with the declared schema and holds rows."""
    rows = []
    for t in (*LENDING_TABLES, "chat_messages"):
        path = table_path(data_dir, t)
        fs, p = storage.filesystem(spark, path)
        exists = bool(fs.exists(p))
        readable, non_empty, columns = False, False, None
        if exists:
            try:
                df = read_raw(spark, data_dir, t)
                columns = len(spark.read.parquet(path).columns)
                non_empty = df.limit(1).count() > 0
                readable = True
            except Exception:
                readable = False
        rows.append((t, exists, readable, non_empty, columns))
    return spark.createDataFrame(
        rows, "table_name string, exists boolean, readable boolean, non_empty boolean, column_count int")


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_root: str) -> DataFrame:
    """Read one raw table with its declared schema, lower-case names, non-finite doubles to NULL, store it."""
    raw = read_raw(spark, data_dir, name)
    doubles = set(P.floating_columns(raw))
    clean = raw.select(*[
        (finite_or_null(F.col(c)) if c in doubles else F.col(c)).alias(c.lower()) for c in raw.columns
    ])
    stats = raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        sum((F.count(F.when(F.isnan(c) | (F.abs(F.col(c)) == F.lit(float("inf"))), 1)) for c in doubles),
            F.lit(0)).cast("bigint").alias("non_finite_replaced"),
    ).first()
    stored = storage.replace_table(clean, f"{out_root}/{name}")
    written = stored.count()
    return spark.createDataFrame(
        [(name, stats["rows_read"], written, stats["non_finite_replaced"])],
        "table_name string, rows_read bigint, rows_written bigint, non_finite_replaced bigint",
    )


def ingest_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the eight raw tables as analysis tables in the shared folder; one summary row per table."""
    out_root = storage.warehouse(spark, "raw")
    return union_all([ingest_table(spark, data_dir, t, out_root) for t in LENDING_TABLES])


# Child key -> parent tables of the reference check.
REFERENCES: tuple[tuple[str, str, tuple[str, ...]], ...] = (
    ("bureau", "SK_ID_CURR", ("application_train", "application_test")),
    ("bureau_balance", "SK_ID_BUREAU", ("bureau",)),
    ("previous_application", "SK_ID_CURR", ("application_train", "application_test")),
    ("pos_cash_balance", "SK_ID_CURR", ("application_train", "application_test")),
    ("pos_cash_balance", "SK_ID_PREV", ("previous_application",)),
    ("credit_card_balance", "SK_ID_CURR", ("application_train", "application_test")),
    ("credit_card_balance", "SK_ID_PREV", ("previous_application",)),
    ("installments_payments", "SK_ID_CURR", ("application_train", "application_test")),
    ("installments_payments", "SK_ID_PREV", ("previous_application",)),
)

QUARANTINED = "quarantined"


def _key_status(rows: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """One row per distinct child key: its row count and whether it is an orphan (non-null, no parent)."""
    per_key = rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    known = parent_keys.withColumn("_known", F.lit(True))
    return per_key.join(known, key, "left").select(
        key, "_n", (F.col(key).isNotNull() & F.col("_known").isNull()).alias("_orphan"))


def reference_check_frames(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Count orphan rows and keys per (child, key); optionally store each child split into orphans and clean rows.

    Orphans are decided per distinct child key (one row per key, however many rows it has), so the
    large child table only meets the small per-key status tables.  When storing, each child is
    written once, partitioned by `quarantined`: orphan rows (an orphan in any checked key) and clean
    rows land in separate folders of the same snapshot (`quarantined=true` / `quarantined=false`; read
    back with partition discovery the flag is text).  The children's writes run as concurrent jobs.
    """
    children: dict[str, list[str]] = {}
    for child, key, _ in REFERENCES:
        children.setdefault(child, []).append(key)
    parents = {(c, k): p for c, k, p in REFERENCES}
    summaries: list[DataFrame] = []
    statuses: list[DataFrame] = []
    writes: list[tuple[DataFrame, str]] = []
    for child, keys in children.items():
        rows = read_raw(spark, data_dir, child)
        flagged = rows
        orphan_any = F.lit(False)
        for key in keys:
            parent_keys = union_all([read_raw(spark, data_dir, p, [key]) for p in parents[(child, key)]]).distinct()
            # one row per distinct key; kept for the counts and the row flags (recomputed if an executor is lost)
            status = _key_status(rows, key, parent_keys).persist()
            statuses.append(status)
            summaries.append(status.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum(F.when(F.col("_orphan"), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.when(F.col("_orphan"), 1)).alias("orphan_keys"),
            ).select(F.lit(child).alias("table_name"), F.lit(key).alias("key_column"),
                     "child_rows", "orphan_rows", "orphan_keys"))
            if out_root is not None:
                orphans = status.filter("_orphan").select(key, F.lit(True).alias(f"_orphan_{key}"))
                flagged = flagged.join(orphans, key, "left")
                orphan_any = orphan_any | F.coalesce(F.col(f"_orphan_{key}"), F.lit(False))
        if out_root is not None:
            # every task writes its own rows into the two folders; no shuffle by the flag
            writes.append((flagged.select(*rows.columns, orphan_any.alias(QUARANTINED)), f"{out_root}/{child}"))
    # the children are independent: their writes are submitted as concurrent Spark jobs
    with ThreadPoolExecutor(max_workers=max(1, len(writes))) as pool:
        done = [pool.submit(storage.write_snapshot, out, path, None, None, (QUARANTINED,)) for out, path in writes]
        for job in done:
            job.result()
    # all (child, key) counts in one job over the kept status tables: a fixed, schema-sized result
    counts = [tuple(r) for r in union_all(summaries).collect()]
    for status in statuses:
        status.unpersist()
    return spark.createDataFrame(
        counts, "table_name string, key_column string, child_rows bigint, orphan_rows bigint, orphan_keys bigint")


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan counts per child table and key; each child stored with orphans and clean rows in separate folders."""
    return reference_check_frames(spark, data_dir, storage.warehouse(spark, "reference_check"))
