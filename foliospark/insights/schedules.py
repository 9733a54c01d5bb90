"""Reconciliation of scheduled SIP installments against actual payments."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import or_zero, rounded_ratio
from foliospark.functions.text import case_when
from foliospark.operators.joins import lookup_join
from foliospark.sources.tables import Tables
from foliospark.warehouse.silver import active_plans


def build_installment_schedule(
    silver: Tables, end_date: date, interval_days: int = 30
) -> DataFrame:
    """Return active plans' installments due by `end_date`, marked "paid", "short" or "missed".

    Each payment is assigned to the latest due date on or before it. Its installment number is
    derived from the days since the plan started, so payments and due dates can be equi-joined.
    """
    plans = (
        active_plans(silver)
        .filter("sip_amount > 0")
        .filter(F.col("start_date") <= end_date)
    )

    def installment_number(date_col: Column | str) -> Column:
        return (F.floor(F.datediff(date_col, "start_date") / interval_days) + 1).cast(
            "int"
        )

    start_dates = plans.select("sip_id", "start_date")
    payments = (
        lookup_join(
            silver["sip_installments"],
            start_dates,
            "sip_id",
            "sip_installment_id",
            how="inner",
        )
        .groupBy(
            "sip_id", installment_number("installment_date").alias("installment_no")
        )
        .agg(F.sum("installment_amount").alias("paid"))
    )
    days_after_start = (F.col("installment_no") - 1) * interval_days
    schedule = (
        plans.withColumn(
            "installment_no",
            F.explode(F.sequence(F.lit(1), installment_number(F.lit(end_date)))),
        )
        .join(payments, ["sip_id", "installment_no"], "left")
        .withColumn("due_date", F.date_add("start_date", days_after_start))
    )
    prices = silver["nav_history"].selectExpr(
        "scheme_id", "nav_date AS due_date", "nav"
    )
    outcome = case_when(
        [(F.isnull("paid"), "missed"), (F.col("paid") < F.col("sip_amount"), "short")],
        "paid",
    )
    return lookup_join(
        schedule, prices, ["scheme_id", "due_date"], row_id="sip_id"
    ).select(
        "sip_id",
        "installment_no",
        "due_date",
        F.col("sip_amount").alias("due_amount"),
        rounded_ratio(F.col("sip_amount"), F.col("nav"), 4).alias("expected_units"),
        or_zero("paid").alias("paid_amount"),
        outcome.alias("outcome"),
    )
