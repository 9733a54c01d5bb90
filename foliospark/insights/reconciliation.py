"""Reconcile upfront commissions against purchases."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import or_zero
from foliospark.functions.text import case_when
from foliospark.sources.tables import Tables


def reconcile_brokerage(
    silver: Tables,
    min_rate: Decimal = Decimal("0.005"),
    max_rate: Decimal = Decimal("0.02"),
) -> DataFrame:
    """Return each transaction's expected commission range, amount paid and first failed check."""
    commissions = (
        silver["brokerage"]
        .dropna(subset=["transaction_id"])
        .groupBy("transaction_id")
        .agg(F.count("*").alias("payments"), F.sum("commission_amount").alias("paid"))
    )
    in_range = F.col("paid_amount").between(F.col("due_low"), F.col("due_high"))
    outcome = case_when(
        [
            (F.isnull("amount"), "no_purchase"),
            (F.col("commission_count") == 0, "unpaid"),
            (F.col("commission_count") > 1, "repeated"),
            (~in_range, "out_of_range"),
        ],
        default="ok",
    )
    return (
        silver["purchases"]
        .join(commissions, "transaction_id", "full")
        .select(
            "transaction_id",
            "amount",
            F.round(F.col("amount") * min_rate, 2).alias("due_low"),
            F.round(F.col("amount") * max_rate, 2).alias("due_high"),
            or_zero("payments").alias("commission_count"),
            or_zero("paid").alias("paid_amount"),
        )
        .withColumn("outcome", outcome)
    )
