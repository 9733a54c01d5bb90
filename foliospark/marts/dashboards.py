"""The 28 datasets behind the five dashboard pages.

The pages cover (a) the firm, (b) clients, (c) advisors, (d) schemes and AMCs, and (e) cash flows.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import sum_or_zero
from foliospark.marts.catalog import MARTS
from foliospark.marts.serving import top_by_metric
from foliospark.operators.numbering import add_global_row_number
from foliospark.operators.ranking import ranking_order, top_n
from foliospark.sources.tables import LazyTables, Tables, union_all
from foliospark.warehouse.star import StarSchema

EXECUTIVE_TOTALS = {
    "total_aum": "Total AUM",
    "total_investment": "Total Investment",
    "total_redemption": "Total Redemption",
    "total_revenue": "Total Revenue",
}

# Client, advisor and scheme leaderboards: (mart, ranking metric, ascending).
CLIENT_LEADERBOARDS = {
    "value": ("client", "current_value", False),
    "best_gain": ("client", "gain_percent", False),
    "worst_gain": ("client", "gain_percent", True),
}
ADVISOR_AND_SCHEME_LEADERBOARDS = {
    "advisor_aum": ("advisor", "total_aum", False),
    "advisor_revenue": ("advisor", "total_revenue", False),
    "advisor_sips": ("advisor", "active_sip_count", False),
    "scheme_aum": ("scheme", "total_aum", False),
    "scheme_best": ("scheme", "average_return", False),
    "scheme_worst": ("scheme", "average_return", True),
}

# Leaderboards aggregated by name: (mart, name column, ranking metric, detail metric, row limit).
FLOW_LEADERBOARDS = {
    "advisor_revenue": ("revenue", "advisor_name", "total_revenue", None, 10),
    "scheme_sip_inflow": (
        "sip",
        "scheme_name",
        "total_sip_amount",
        "installment_count",
        10,
    ),
    "client_sip_value": ("sip", "client_name", "current_value", "total_sip_amount", 15),
    "scheme_redemptions": ("redemption", "scheme_name", "redeemed_amount", None, 10),
}


def build_widget_tables(marts: Tables, star: StarSchema) -> Tables:
    """Build each widget's dataset lazily, sorted if the widget displays ordered data."""

    def sort_by_aum(mart: str) -> DataFrame:
        return marts[mart].orderBy(
            ranking_order("total_aum", MARTS[mart].name, MARTS[mart].entity_id)
        )

    builders: dict[str, Callable[[], DataFrame]] = {
        "a1": lambda: marts["executive"],
        "a2": lambda: executive_totals(marts["executive"]),
        "a3": lambda: marts["executive"].select("active_sips", "active_schemes"),
        "b1": lambda: entity_board(marts, "value"),
        "b2": lambda: entity_board(marts, "best_gain"),
        "b3": lambda: entity_board(marts, "worst_gain"),
        "b4": lambda: marts["client"].select("gain_percent"),
        "b5": lambda: rank_clients_by_value(marts["client"]).orderBy("position"),
        "b6": lambda: diversification(marts["client"]).orderBy("active_scheme_count"),
        "c1": lambda: entity_board(marts, "advisor_aum"),
        "c2": lambda: entity_board(marts, "advisor_revenue"),
        "c3": lambda: marts["advisor"].select(
            "advisor_name", "total_clients", "average_client_aum"
        ),
        "c4": lambda: entity_board(marts, "advisor_sips"),
        "c5": lambda: sort_by_aum("advisor"),
        "d1": lambda: category_assets(marts["scheme"]).orderBy("position"),
        "d2": lambda: entity_board(marts, "scheme_aum"),
        "d3": lambda: entity_board(marts, "scheme_best"),
        "d4": lambda: entity_board(marts, "scheme_worst"),
        "d5": lambda: sort_by_aum("amc"),
        "d6": lambda: marts["amc"].select("amc_name", "scheme_count", "investor_count"),
        "d7": lambda: sort_by_aum("scheme"),
        "e1": lambda: revenue_trend(marts["revenue"]).orderBy("year", "month"),
        "e2": lambda: flow_board(marts, "advisor_revenue"),
        "e3": lambda: flow_board(marts, "scheme_sip_inflow"),
        "e4": lambda: flow_board(marts, "client_sip_value"),
        "e5": lambda: redemption_trend(marts["redemption"]).orderBy(
            "redemption_year", "redemption_month"
        ),
        "e6": lambda: flow_board(marts, "scheme_redemptions"),
        "e7": lambda: net_flow(star, marts["redemption"]).orderBy("year", "month"),
    }
    return LazyTables(builders, lambda name: builders[name]())


def executive_totals(executive_df: DataFrame) -> DataFrame:
    totals = [
        F.col(column).cast("double").alias(label)
        for column, label in EXECUTIVE_TOTALS.items()
    ]
    return executive_df.unpivot([], totals, "metric", "value")


def entity_board(marts: Tables, board: str, n: int = 10) -> DataFrame:
    """Return the top `n` clients, advisors or schemes for a leaderboard.

    Gain rankings only include clients with a positive total investment.
    """
    mart, metric, ascending = (CLIENT_LEADERBOARDS | ADVISOR_AND_SCHEME_LEADERBOARDS)[
        board
    ]
    df = (
        marts[mart].filter("total_investment > 0")
        if metric == "gain_percent"
        else marts[mart]
    )
    return top_by_metric({mart: df}, mart, metric, n, ascending)


def flow_board(marts: Tables, board: str) -> DataFrame:
    """Return the top names by total across all months, combining same-named entities."""
    mart, name_col, value_col, detail_col, n = FLOW_LEADERBOARDS[board]
    totals = (
        marts[mart]
        .groupBy(F.col(name_col).alias("name"))
        .agg(
            F.sum(value_col).alias("value"),
            (F.sum(detail_col) if detail_col else F.lit(None))
            .cast("double")
            .alias("detail"),
        )
    )
    top_df = top_n(totals, ranking_order("value", "name"), n)
    return top_df.withColumn("value", F.col("value").cast("double"))


def union_leaderboards(
    marts: Tables, boards: Iterable[str], builder: Callable[[Tables, str], DataFrame]
) -> DataFrame:
    """Union several leaderboards, identifying each in the `board` column."""
    return union_all(
        builder(marts, name).select(F.lit(name).alias("board"), "*") for name in boards
    )


def gain_histogram(clients: DataFrame, width: int = 5) -> DataFrame:
    bin_start = F.floor(F.col("gain_percent") / width).cast("bigint") * width
    return clients.groupBy(bin_start.alias("bin_start")).agg(
        F.count("*").alias("client_count")
    )


def rank_clients_by_value(clients: DataFrame) -> DataFrame:
    """Rank all portfolios by current value, adding a `position` column for pagination."""
    order = ranking_order("current_value", "client_name", "client_id")
    return add_global_row_number(clients, order, "position")


def diversification(clients: DataFrame) -> DataFrame:
    return clients.groupBy("active_scheme_count").agg(
        F.count("*").alias("client_count")
    )


def category_assets(schemes: DataFrame) -> DataFrame:
    totals = schemes.groupBy("category_name").agg(
        F.sum("total_aum").alias("category_aum")
    )
    ranked_df = add_global_row_number(
        totals, ranking_order("category_aum", "category_name"), "position"
    )
    return ranked_df.select(
        "category_name", "category_aum", F.col("position").cast("int")
    )


def revenue_trend(revenue: DataFrame) -> DataFrame:
    amount_cols = ("brokerage_amount", "trail_commission", "total_revenue")
    return revenue.groupBy("year", "month").agg(
        *[F.sum(name).alias(name) for name in amount_cols]
    )


def get_redemption_details(star: StarSchema) -> DataFrame:
    """Return one row per redemption with the mart's period, count and amount columns.

    This avoids the joins needed to build the full redemption mart.
    """
    return star.events("fact_redemptions").select(
        star.calendar.year().alias("redemption_year"),
        star.calendar.month().alias("redemption_month"),
        F.lit(1).alias("redemption_count"),
        "redeemed_amount",
    )


def redemption_trend(redemptions: DataFrame) -> DataFrame:
    """Aggregate the redemption mart or the output of `get_redemption_details` by month."""
    return redemptions.groupBy("redemption_year", "redemption_month").agg(
        F.sum("redeemed_amount").alias("total_redeemed"),
        F.sum("redemption_count").alias("redemption_events"),
    )


def net_flow(star: StarSchema, redemptions: DataFrame) -> DataFrame:
    """Plan inflow against redemptions per month; installments outside the calendar are left out."""
    inflow = star.events("fact_sip_installments").select(
        star.calendar.year().alias("year"),
        star.calendar.month().alias("month"),
        "installment_amount",
    )
    outflow = redemptions.selectExpr(
        "redemption_year AS year", "redemption_month AS month", "redeemed_amount"
    )
    return (
        union_all([inflow.dropna(subset=["year"]), outflow], fill_missing=True)
        .groupBy("year", "month")
        .agg(
            sum_or_zero("installment_amount").alias("sip_inflow"),
            sum_or_zero("redeemed_amount").alias("redemption_outflow"),
        )
        .withColumn("net_flow", F.col("sip_inflow") - F.col("redemption_outflow"))
    )
