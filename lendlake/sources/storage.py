"""Stored tables as immutable snapshots in a shared folder.

A job that "replaces" a stored table writes a new snapshot folder
`<root>/<table>/snapshot=<run id>.<attempt>` and readers take the newest committed snapshot
(one whose job commit wrote the `_SUCCESS` marker).
Nothing is deleted: a rerun never appends to the old rows and never removes
files it did not write itself, and a job that dies half way leaves only an
uncommitted `_temporary` folder that readers ignore.

The root folder comes from the session's `spark.checkpoint.dir`, the folder a
cluster shares between all executors; it is also where `DataFrame.checkpoint`
cuts lineage.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT = "snapshot"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: `spark.checkpoint.dir`, else the context's checkpoint folder.

    Also installs the folder for `DataFrame.checkpoint` when the context has none yet.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    installed = sc.getCheckpointDir()
    if installed:
        return installed.rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def warehouse(spark: SparkSession, *parts: str) -> str:
    """A folder for this package's stored tables under the shared folder."""
    return "/".join([shared_dir(spark), "lendlake", *parts])


def new_run_id() -> str:
    """Sortable, unique id of one run: nanoseconds since epoch plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_snapshot(df: DataFrame, table_dir: str, run_id: str | None = None, partitions: int | None = None,
                   partition_by: tuple[str, ...] = ()) -> str:
    """Write `df` as a new snapshot of the table at `table_dir`; returns the snapshot path.

    The folder name is the run id plus a random attempt suffix, so a retried run never collides with
    the folder of an attempt that died before committing.
    """
    run_id = run_id or new_run_id()
    path = f"{table_dir.rstrip('/')}/{SNAPSHOT}={run_id}.{uuid.uuid4().hex[:8]}"
    out = df.repartition(partitions) if partitions else df
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def filesystem(spark: SparkSession, path: str):
    """The Hadoop file system of `path` and the path object (for existence checks and listings)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_snapshots(spark: SparkSession, table_dir: str) -> dict[str, str]:
    """Run id -> path of every committed snapshot (a `_SUCCESS` marker written by the job commit)."""
    fs, pattern = filesystem(spark, f"{table_dir.rstrip('/')}/{SNAPSHOT}=*/_SUCCESS")
    found = fs.globStatus(pattern) or []
    out: dict[str, str] = {}
    for status in found:
        folder = status.getPath().getParent()
        run_id = folder.getName().split("=", 1)[1].rsplit(".", 1)[0]
        out.setdefault(run_id, folder.toString())
    return out


def snapshot_exists(spark: SparkSession, table_dir: str, run_id: str) -> bool:
    """True when a snapshot of `run_id` was fully committed."""
    return run_id in committed_snapshots(spark, table_dir)


def latest_snapshot(spark: SparkSession, table_dir: str, before: str | None = None) -> str | None:
    """Path of the newest committed snapshot (optionally the newest with run id < `before`)."""
    snaps = committed_snapshots(spark, table_dir)
    ids = sorted(r for r in snaps if before is None or r < before)
    return snaps[ids[-1]] if ids else None


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest committed snapshot of a stored table."""
    path = latest_snapshot(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return spark.read.parquet(path)


def replace_table(df: DataFrame, table_dir: str, partitions: int | None = None) -> DataFrame:
    """Store `df` as the table's new current content and return a DataFrame reading it back."""
    spark = df.sparkSession
    path = write_snapshot(df, table_dir, partitions=partitions)
    return spark.read.parquet(path)


def tables_state(spark: SparkSession, data_dir: str) -> tuple:
    """Names, sizes and times of the files behind the tables of a folder: another state means other results."""
    fs, folder = filesystem(spark, data_dir)
    files = [f for table in fs.listStatus(folder) for f in (fs.listStatus(table.getPath()) if table.isDirectory() else [table])]
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files))


def short_name(*about) -> str:
    """A folder name for everything that belongs to the given values."""
    return hashlib.sha256(repr(about).encode()).hexdigest()[:16]
