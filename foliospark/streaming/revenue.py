"""Streaming aggregation of monthly revenue from the two commission feeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.dates import Calendar, date_key
from foliospark.functions.exact import MONEY_TYPE
from foliospark.marts.build import revenue_amounts
from foliospark.operators.joins import lookup_join
from foliospark.settings import CALENDAR
from foliospark.sources.folders import Folder
from foliospark.sources.keyed import DELETED_COLUMN
from foliospark.sources.tables import Tables
from foliospark.streaming.job import RetractableTotalsStream
from foliospark.warehouse.facts import COMMISSION_FEEDS, commissions


class RevenueStream(RetractableTotalsStream):
    """Maintains the revenue mart incrementally.

    Each sum is stored with its count of non-null values. This distinguishes a true zero from a
    total whose values have all been retracted, which reverts to null.
    """

    inputs = tuple(COMMISSION_FEEDS)
    static_inputs = ("advisors",)
    keys = ("advisor_id", "year", "month")

    def __init__(
        self,
        inbox: Folder,
        folder: Folder,
        silver: Tables,
        calendar: Calendar = CALENDAR,
    ):
        """The calendar may be extended between runs, but only before data passes its end date."""
        super().__init__(inbox, folder, silver)
        self.calendar = calendar

    def read(self) -> DataFrame:
        totals_df = self._totals.read()
        return totals_df.select(
            "advisor_id", "advisor_name", "month", "year", *revenue_amounts()
        )

    def _contributions(self, silver: Tables, sign: int) -> DataFrame:
        advisors_df = silver["advisors"].selectExpr(
            "advisor_id", "advisor_name", "true AS known"
        )
        commissions_df = commissions(silver).withColumn(
            "date_key", date_key("commission_date")
        )
        measures = [F.lit(sign).alias("commissions")]
        for name, amount in revenue_amounts().items():
            measures.append((amount * sign).alias(name))
            measures.append(
                (amount.isNotNull().cast("int") * sign).alias(f"{name}_values")
            )
        return lookup_join(
            commissions_df, advisors_df, "advisor_id", row_id="commission_id"
        ).select(
            F.when(F.col("known"), F.col("advisor_id")).alias("advisor_id"),
            "advisor_name",
            self.calendar.year().alias("year"),
            self.calendar.month().alias("month"),
            *measures,
        )

    def _book(self, deltas_df: DataFrame, batch_id: int) -> None:
        is_first_batch = self._totals.last_version() is None
        existing_df = None if is_first_batch else self._totals.read_keys(deltas_df)
        self._totals.commit(self._add_up(deltas_df, existing_df), batch_id)

    def _add_up(self, deltas_df: DataFrame, existing_df: DataFrame | None) -> DataFrame:
        combined_df = (
            deltas_df if existing_df is None else deltas_df.unionByName(existing_df)
        )
        agg_exprs = {"commissions": F.sum("commissions")}
        for name in revenue_amounts():
            non_null_count = agg_exprs[f"{name}_values"] = F.sum(f"{name}_values")
            agg_exprs[name] = F.when(non_null_count > 0, F.sum(name)).cast(MONEY_TYPE)
        return (
            combined_df.groupBy(*self.keys, "advisor_name")
            .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
            .withColumn(DELETED_COLUMN, F.col("commissions") == 0)
        )
