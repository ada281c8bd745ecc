"""From raw documents to packed training sequences: five stages, each stored before the next one reads it.

Quality rules, near duplicates, benchmark contamination, secrets, packing.  A stage takes
`(spark, docs, data_dir)`.  All but the last return the columns of `documents`; the last returns one row for
each piece of a packed sequence.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.contamination import find_contamination
from lendlake.llm.names import unused
from lendlake.llm.near_duplicates import link_near_duplicates
from lendlake.llm.packing import pack_documents
from lendlake.llm.repetition import keep_unrepetitive
from lendlake.llm.secrets import redact_secrets
from lendlake.sources import storage

#: Documents are near duplicates when so many percent of their runs of so many words are the same.
SHINGLE, PERCENT = 5, 80


def place() -> Column:
    """A row's place in the stored table, which tells it from others whatever their ids."""
    return F.xxhash64("_metadata.file_path", "_metadata.row_index")


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly symbols."""
    return keep_unrepetitive(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the smallest id, and of rows with the same id the first.

    Rows without a word form no group and stay.
    """
    row = unused(docs, "row")
    rows = docs.withColumn(row, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", place().alias("place")))
    others = link_near_duplicates(rows, row, shingle=SHINGLE, percent=PERCENT).filter(F.col(row) != F.col("component_id")).select(row)
    return rows.join(others, row, "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the rows that contain a test item, and no other row with the same id."""
    row = unused(docs, "row")
    rows = docs.withColumn(row, place())
    leaks = find_contamination(rows, spark.read.parquet(f"{data_dir}/benchmark.parquet"), row).select(row).distinct()
    return rows.join(leaks, row, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts; every document stays."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over `documents` and return the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = storage.warehouse(spark, "corpus_pipeline", uuid.uuid4().hex)
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
