"""Raw tables delivered as CSV files: read with declared types, stored as tables, unreadable lines set aside.

Strings stand in double quotes, with inner quotes doubled, and may hold line breaks.  An empty field without quotes is
NULL, one with quotes is an empty string.  A line with a field that doesn't fit its column's type goes to the quarantine as it
stands.  A table comes as a folder of files, each with a header that must name the declared columns; a file is read by
one task, so large tables should come in many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import storage
from lendlake.sources.tables import LENDING_TABLES, RAW_SCHEMAS, double_columns, finite_or_null_sql, quote, union_all

CSV_TABLES = (*LENDING_TABLES, "application_details")
LINE = "unreadable_line"
TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
#: Stands for NULL while a file is read; the code point is no character, so no text holds it.
NULL_MARK = "\uffff"


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All lines: declared columns, and the line itself in `unreadable_line` where a field doesn't fit."""
    return (spark.read.schema(f"{schema}, {LINE} STRING")
            .options(header=True, enforceSchema=False, multiLine=True, lineSep="\n", escape='"', nullValue=NULL_MARK, emptyValue="", mode="PERMISSIVE",
                     columnNameOfCorruptRecord=LINE, timestampNTZFormat=TIMESTAMP, columnPruning=False).csv(path))


def ingest_csv_table(spark: SparkSession, csv_dir: str, name: str, out_root: str) -> DataFrame:
    """Store one table and its unreadable lines, replacing earlier ones; returns its summary row.

    NaN and infinite numbers become NULL; every other value is stored as it came.
    """
    lines = read_csv(spark, f"{csv_dir}/{name}", RAW_SCHEMAS[name])
    columns = [c for c in lines.columns if c != LINE]
    doubles = set(double_columns(lines))
    typed = lines.filter(F.col(LINE).isNull()).selectExpr(*[finite_or_null_sql(c) if c in doubles else quote(c) for c in columns])
    fields_read = sum((F.col(c).isNotNull().cast("int") for c in columns), F.lit(0))
    unreadable = lines.filter(F.col(LINE).isNotNull()).select(F.lit(name).alias("table_name"), F.col(LINE).alias("line"), fields_read.alias("fields_read"))
    table = storage.replace_table(typed, f"{out_root}/tables/{name}")
    quarantine = storage.replace_table(unreadable, f"{out_root}/quarantine/{name}")
    strings = [f.name for f in table.schema.fields if f.dataType.simpleString() == "string"]
    total = lambda parts: F.coalesce(F.sum(sum(parts, F.lit(0).cast("bigint"))), F.lit(0).cast("bigint"))
    return table.agg(F.count(F.lit(1)).alias("rows_loaded"), total([F.col(c).isNotNull().cast("bigint") for c in columns]).alias("filled_values"),
                     total([F.coalesce(F.length(c), F.lit(0)).cast("bigint") for c in strings]).alias("text_characters")).select(
        F.lit(name).alias("table_name"), "rows_loaded", F.lit(quarantine.count()).cast("bigint").alias("rows_quarantined"), "filled_values", "text_characters")


def ingest_csv(spark: SparkSession, csv_dir: str, out_root: str, tables: tuple[str, ...] = CSV_TABLES) -> DataFrame:
    """Store all tables of a folder; one summary row for each."""
    return union_all([ingest_csv_table(spark, csv_dir, t, out_root) for t in tables])
