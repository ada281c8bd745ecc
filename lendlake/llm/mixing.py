"""Mix sources by weights that change during training.

A schedule gives a source's weight at moments from 0, the start of training, to 1, its end; between them the weight
changes evenly.  The weight's integral is the source's share of all words taken.  No source is read more often than
allowed: what it can't give goes to the others by weight, until none is above its limit.

A source's documents stand in the order of a hash.  Its demand grows with the integral of its weight, and turning that
around gives each document the moment at which as many words are wanted as stand before it.  Sorted by these moments,
the documents of all sources follow the schedules.  The last document of a source's last pass is read only as far as
the target goes.

Words before a document are counted in two steps, over slices of the hash and within a slice, so a source with most of
the documents is spread over many tasks.  The plan of targets has one row per source.

Documents without words are never taken.  A source without a schedule, or with no weight, is not used; a null source is a
source of its own.  Equal rows are taken one after another.  Columns named like a result are replaced by it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendlake.llm.components import stored
from lendlake.llm.names import unused

WORD = r"[^\x20\x09-\x0D]+"
PERCENT, MOST_PASSES = 150, 2
SCHEDULE = "array<struct<at:double,weight:double>>"


def integrate(schedule: Column) -> Column:
    """The schedule's pieces: where each begins, its weight there, how fast that grows, its integral and the one before it."""
    pieces = F.zip_with(F.slice(schedule, F.lit(1), F.size(schedule) - 1), F.slice(schedule, F.lit(2), F.size(schedule) - 1), lambda a, b: F.struct(
        a["at"].alias("at"), a["weight"].alias("weight"), ((b["weight"] - a["weight"]) / (b["at"] - a["at"])).alias("growth"),
        ((a["weight"] + b["weight"]) / 2 * (b["at"] - a["at"])).alias("area")))
    upto = lambda k: F.aggregate(F.slice(pieces, F.lit(1), k), F.lit(0.0), lambda total, piece: total + piece["area"])
    return F.transform(pieces, lambda piece, k: F.struct(piece["at"].alias("at"), piece["weight"].alias("weight"), piece["growth"].alias("growth"),
                                                         piece["area"].alias("area"), upto(k).alias("before")))


def moment(pieces: Column, wanted: Column) -> Column:
    """The moment at which the integral of the weight reaches `wanted`."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= wanted) & (p["area"] > 0)), -1)
    rest = F.greatest(F.lit(0.0), wanted - piece["before"])
    root = F.sqrt(F.greatest(F.lit(0.0), piece["weight"] * piece["weight"] + 2 * piece["growth"] * rest))
    return piece["at"] + F.coalesce(F.try_divide(2 * rest, piece["weight"] + root), F.lit(0.0))


def plan_targets(sources: DataFrame, percent: float = PERCENT, most_passes: float = MOST_PASSES) -> DataFrame:
    """Adds `target`, the words to take of each source, to its row with `source_size` and `weight`.

    With the sources in order of limit by weight, the level at which the first so many are at their limit is highest
    for the right number of them.
    """
    order = Window.orderBy(F.try_divide("source_size", "weight").asc_nulls_last(), "source_key")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * (percent / 100)
    full = F.coalesce(F.sum("source_size").over(before), F.lit(0)) * F.lit(float(most_passes))
    level = sources.withColumn("level", F.try_divide(wanted - full, F.sum("weight").over(after)))
    highest = F.coalesce(F.max("level").over(Window.partitionBy()), F.lit(0.0))
    return level.withColumn("target", F.least(F.col("source_size") * F.lit(float(most_passes)), highest * F.col("weight"))).drop("level")


def mix_sources(docs: DataFrame, schedules: DataFrame, percent: float = PERCENT, most_passes: float = MOST_PASSES,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """The input rows with their part in the mix.

    `schedules` has a source's name and its `schedule`.  New columns: size (words of the text), source_size and target
    (words of its source, there and wanted), taken (words taken, repeats counted), reads (position in training from 0 to 1,
    and words, for each time the document is taken) and position (of the first read; null if there is none).
    """
    results = ("size", "source_size", "target", "taken", "reads", "position")
    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in results]
    source_key, piece, place, before, pieces, weight = (unused(docs, n) for n in ("source_key", "piece", "place", "before", "pieces", "weight"))
    key = lambda source: F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    slices = max(1, math.isqrt(docs.select(id_column).count()))
    rows = (docs.withColumn(place, F.xxhash64(id_column, text_column)).withColumn(source_key, key(source_column))
            .withColumn(piece, F.pmod(place, F.lit(slices)))
            .select(*columns, source_key, piece, place, F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")))

    sizes = stored(rows.groupBy(source_key, piece).agg(F.sum("size").alias("size")), "source_sizes")
    weights = schedules.select(key(source_column).alias("source_key"), integrate(F.col("schedule").cast(SCHEDULE)).alias(pieces))
    weights = weights.withColumn("weight", F.aggregate(pieces, F.lit(0.0), lambda total, p: total + p["area"]))
    sources = sizes.groupBy(F.col(source_key).alias("source_key")).agg(F.sum("size").alias("source_size"))
    plan = plan_targets(sources.join(weights, "source_key", "left").fillna(0.0, ["weight"]), percent, most_passes)
    plan = plan.withColumnsRenamed({"source_key": source_key, "weight": weight})
    earlier = Window.partitionBy(source_key).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select(source_key, piece, F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(before)).join(stored(plan, "source_targets"), source_key)

    inside = Window.partitionBy(source_key, piece).orderBy(place, "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col(before) + F.coalesce(F.sum("size").over(inside), F.lit(0))
    target = F.round("target").cast("bigint")

    def read(k: Column) -> Column:
        begin = k * F.col("source_size") + F.col(before)
        words = F.greatest(F.lit(0).cast("bigint"), F.least(F.col("size"), target - begin))
        at = moment(F.col(pieces), F.try_divide(begin, F.col("target")) * F.col(weight))
        return F.struct(F.when(words > 0, at).alias("position"), words.alias("words"))

    reads = F.filter(F.transform(F.sequence(F.lit(0), F.lit(math.ceil(most_passes) - 1)), read), lambda r: r["words"] > 0)
    placed = rows.join(begins, [source_key, piece]).withColumn(before, start).withColumn("reads", reads)
    return placed.select(*columns, "size", "source_size", "target",
                         F.aggregate("reads", F.lit(0).cast("bigint"), lambda total, r: total + r["words"]).alias("taken"), "reads",
                         F.try_element_at("reads", F.lit(1))["position"].alias("position"))


def in_training_order(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows sorted by position over all partitions; those without a position come last."""
    order = [F.col("position").asc_nulls_last(), F.xxhash64(id_column).asc()]
    return mixed.repartitionByRange(*order).sortWithinPartitions(*order)


def training_reads(mixed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The training data: one row for each time a document is read, in order, with the `words` to read of it."""
    rest = [F.col(f"`{c}`") for c in mixed.columns if c not in ("reads", "position", "words", "taken")]
    return in_training_order(mixed.select(*rest, F.inline("reads")), id_column)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The part of every row of `documents` in a mix of half as many words again.

    Sources in order of name, the null source last, weigh 3, 1 and 2 in turn.  Training begins with equal weights and moves
    evenly towards its sources' own, so that the mean over all of it is their weight.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(3))
    weight = F.element_at(F.array(F.lit(3.0), F.lit(1.0), F.lit(2.0)), turn + 1)
    knots = F.array(F.struct(F.lit(0.0).alias("at"), F.lit(2.0).alias("weight")), F.struct(F.lit(1.0).alias("at"), (2 * weight - 2).alias("weight")))
    schedules = docs.select("source").distinct().select("source", knots.alias("schedule"))
    return in_training_order(mix_sources(docs, schedules)).select("doc_id", "size", "source_size", "target", "taken", "position")
