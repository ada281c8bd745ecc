"""How long loans stay free of arrears: a Kaplan-Meier curve for each contract type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.sources.tables import read_clean


def arrears_survival(months: DataFrame, loans: DataFrame) -> DataFrame:
    """(name_contract_type, month_on_book, loans_followed, new_arrears, arrears_free_rate) of loans with monthly rows.

    A loan is followed from its first month to its first one past due, or else to its last.  Loans are counted by the
    month in which that ends, so only a row for each type and month is put in order.
    """
    late = F.min(F.when(F.col("SK_DPD") > 0, F.col("MONTHS_BALANCE")))
    followed = months.groupBy("SK_ID_PREV").agg(
        (F.coalesce(late, F.max("MONTHS_BALANCE")) - F.min("MONTHS_BALANCE")).alias("month_on_book"), late.isNotNull().cast("int").alias("late"))
    ended = followed.join(loans, "SK_ID_PREV").groupBy("NAME_CONTRACT_TYPE", "month_on_book").agg(
        F.count(F.lit(1)).alias("ended"), F.sum("late").alias("new_arrears"))
    every = ended.groupBy("NAME_CONTRACT_TYPE").agg(F.max("month_on_book").alias("last")).select(
        "NAME_CONTRACT_TYPE", F.explode(F.sequence(F.lit(0), "last")).alias("month_on_book"))
    known = ended.withColumnsRenamed({"NAME_CONTRACT_TYPE": "type", "month_on_book": "month"})
    table = every.join(known, F.col("NAME_CONTRACT_TYPE").eqNullSafe(F.col("type")) & (F.col("month_on_book") == F.col("month")), "left").fillna(
        0, ["ended", "new_arrears"])
    order = Window.partitionBy("NAME_CONTRACT_TYPE").orderBy("month_on_book")
    at_risk = table.withColumn("loans_followed", F.sum("ended").over(order.rowsBetween(0, Window.unboundedFollowing)))
    kept = F.collect_list(1 - F.col("new_arrears") / F.col("loans_followed")).over(order)
    return at_risk.select(F.col("NAME_CONTRACT_TYPE").alias("name_contract_type"), "month_on_book", "loans_followed", "new_arrears",
                          F.aggregate(kept, F.lit(1.0), lambda rate, share: rate * share).alias("arrears_free_rate"))


def loan_arrears_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrears-free rates of cash and consumer loans by months on book."""
    return arrears_survival(read_clean(spark, data_dir, "pos_cash_balance", ["SK_ID_PREV", "MONTHS_BALANCE", "SK_DPD"]),
                            read_clean(spark, data_dir, "previous_application", ["SK_ID_PREV", "NAME_CONTRACT_TYPE"]))
