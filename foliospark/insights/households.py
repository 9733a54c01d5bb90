"""Group clients into households by shared PAN, mobile number or email."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.operators.components import connected_components
from foliospark.operators.joins import lookup_join
from foliospark.operators.ranking import top_n_per_group

LINKING_COLUMNS = ["pan", "mobile", "email"]


def assign_households(investors: DataFrame, most_sharers: int = 20) -> DataFrame:
    """Return each client's household id (the lowest id in its connected component) and size.

    Values shared by more than `most_sharers` clients are ignored as placeholders. Detecting one
    takes only `most_sharers + 1` rows, so a hot key's rows are never all sent to a single task.
    """
    match_key = ["column", "value"]
    identifiers = investors.unpivot("client_id", LINKING_COLUMNS, *match_key).filter(
        "value <> ''"
    )
    edges = (
        top_n_per_group(identifiers, match_key, [F.asc("client_id")], most_sharers + 1)
        .groupBy(match_key)
        .agg(F.collect_list("client_id").alias("sharers"))
        .filter(F.size("sharers").between(2, most_sharers))
        .select(F.array_min("sharers").alias("a"), F.explode("sharers").alias("b"))
    )
    components = connected_components(edges).withColumnRenamed("node", "client_id")
    households = components.groupBy("component").agg(
        F.min("client_id").alias("household_id"), F.count("*").alias("household_size")
    )
    members = lookup_join(components, households, "component", row_id="client_id")
    return investors.join(members, "client_id", "left").select(
        "client_id",
        F.coalesce("household_id", "client_id").alias("household_id"),
        F.coalesce("household_size", F.lit(1)).alias("household_size"),
    )
