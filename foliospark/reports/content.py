"""Report content: KPI cards and top-N related rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions import formats
from foliospark.functions.exact import VALUE_TYPE
from foliospark.functions.text import format_template
from foliospark.marts.catalog import MARTS
from foliospark.operators.joins import lookup_join
from foliospark.operators.ranking import ranking_order, top_n_per_group
from foliospark.sources.tables import Tables, union_all

# KPI card fields for each report type, in display order.
KPI_CARD_FIELDS = {
    "client": ("total_investment", "current_value", "gain_loss", "active_scheme_count"),
    "advisor": (
        "total_aum",
        "total_clients",
        "total_revenue",
        "total_commission",
        "active_sip_count",
    ),
    "scheme": ("total_aum", "average_return", "investor_count", "latest_nav"),
    "amc": ("total_aum", "average_return", "investor_count", "scheme_count"),
    "executive": (
        "total_aum",
        "total_investment",
        "total_redemption",
        "total_revenue",
        "total_clients",
        "total_advisors",
        "active_schemes",
        "active_sips",
    ),
}


@dataclass(frozen=True)
class Relation:
    """The `source` rows related to a `mart` report: those matching on `link`, or all if unset."""

    mart: str
    name: str
    source: str
    link: str | None
    label: str
    value: str
    shown: int = 10

    def link_value(self) -> Column:
        """Return the join key expression, used for both the entity and its related rows."""
        return (F.col(self.link).cast("string") if self.link else F.lit("")).alias(
            "link"
        )


RELATIONS = (
    Relation("client", "sips", "sip", "client_id", "scheme_name", "total_sip_amount"),
    Relation(
        "client",
        "redemptions",
        "redemption",
        "client_id",
        "scheme_name",
        "redeemed_amount",
    ),
    Relation(
        "advisor", "clients", "client", "advisor_name", "client_name", "current_value"
    ),
    Relation("scheme", "sips", "sip", "scheme_name", "client_name", "total_sip_amount"),
    Relation("amc", "schemes", "scheme", "amc_name", "scheme_name", "total_aum"),
    Relation(
        "executive",
        "top_advisors",
        "advisor",
        None,
        "advisor_name",
        "total_aum",
        shown=5,
    ),
    Relation(
        "executive", "top_schemes", "scheme", None, "scheme_name", "total_aum", shown=5
    ),
)

ENTITY_KEYS = ["mart", "entity_id"]
LINK_KEYS = ["mart", "relation", "link"]


def with_entity_key(df: DataFrame) -> DataFrame:
    """Replace `ENTITY_KEYS` with an `entity` struct, so the firm's null ID matches in joins."""
    return df.withColumn("entity", F.struct(*ENTITY_KEYS)).drop(*ENTITY_KEYS)


def get_entity_rows(marts: Tables, mart: str, *columns: Column) -> DataFrame:
    """Select `mart`, `entity_id` and the given columns for each reportable entity in a mart.

    The firm-level entity has a null ID.
    """
    id_column = MARTS[mart].entity_id
    df = marts[mart].dropna(subset=[id_column]) if id_column else marts[mart]
    entity_id = F.col(id_column) if id_column else F.lit(None).cast("bigint")
    return df.select(F.lit(mart).alias("mart"), entity_id.alias("entity_id"), *columns)


def build_kpi_cards(marts: Tables) -> DataFrame:
    """Return one row per entity and KPI card, with the value formatted for display."""

    def build_mart_cards(mart: str) -> DataFrame:
        entries = [
            F.struct(
                F.lit(position).alias("position"),
                F.lit(field).alias("field"),
                format_card_value(field).alias("text"),
            )
            for position, field in enumerate(KPI_CARD_FIELDS[mart], start=1)
        ]
        return get_entity_rows(marts, mart, F.inline(F.array(*entries)))

    return union_all(map(build_mart_cards, KPI_CARD_FIELDS))


def format_card_value(field: str) -> Column:
    if field == "gain_loss":
        change = formats.percent("gain_percent")
        return format_template(
            "{amount} ({change})", amount=formats.rupees(field), change=change
        )
    if field in formats.MONEY_COLUMNS:
        return formats.rupees(field)
    if field in formats.PERCENT_COLUMNS:
        return formats.percent(field)
    return (
        formats.plain(field, 4)
        if field in formats.QUANTITY_COLUMNS
        else formats.grouped(field)
    )


def get_entity_links(marts: Tables, only: DataFrame | None = None) -> DataFrame:
    """Return one row per entity and `relation`, with the `link` join key for its related rows.

    If given, `only` restricts the result to those entities and must not contain duplicates.
    """

    def build_mart_links(mart: str) -> DataFrame:
        entries = [
            F.struct(F.lit(relation.name).alias("relation"), relation.link_value())
            for relation in RELATIONS
            if relation.mart == mart
        ]
        return get_entity_rows(marts, mart, F.inline(F.array(*entries)))

    all_links = union_all(map(build_mart_links, KPI_CARD_FIELDS))
    if only is None:
        return all_links
    matched = with_entity_key(all_links).join(
        with_entity_key(only.select(ENTITY_KEYS)), "entity"
    )
    return matched.select("entity.*", "relation", "link")


def get_linked_rows(marts: Tables, relation: Relation, *columns: Column) -> DataFrame:
    """Select `LINK_KEYS` and the given columns from a relation's source, dropping null links."""
    literals = [
        F.lit(relation.mart).alias("mart"),
        F.lit(relation.name).alias("relation"),
    ]
    df = marts[relation.source].select(*literals, relation.link_value(), *columns)
    return df.dropna(subset=["link"])


def related_rows(
    marts: Tables,
    links: DataFrame | None = None,
    details: Callable[[Relation], Column] | None = None,
) -> DataFrame:
    """Return the top related rows and total related count for all entities, or those in `links`.

    Rows are ranked once per join key, so entities with the same name reuse the same result.
    If given, `details` builds an extra `details` column from each relation's source rows.
    """
    extra_cols = ["details"] if details else []
    candidates = union_all(
        get_linked_rows(
            marts,
            relation,
            F.lit(relation.shown).alias("shown"),
            F.col(relation.label).alias("label"),
            F.col(relation.value).cast(VALUE_TYPE).alias("value"),
            *[details(relation).alias(name) for name in extra_cols],
        )
        for relation in RELATIONS
    )
    max_rows = max(relation.shown for relation in RELATIONS)
    top_row = F.struct(
        "position", "label", F.col("value").cast("double").alias("value"), *extra_cols
    )
    per_link = (
        top_n_per_group(
            candidates,
            LINK_KEYS,
            ranking_order("value", "label", *extra_cols),
            max_rows,
        )
        .filter(F.col("position") <= F.col("shown"))
        .groupBy(LINK_KEYS)
        .agg(F.collect_list(top_row).alias("leaders"))
        .join(
            candidates.groupBy(LINK_KEYS).agg(F.count("*").alias("related_count")),
            LINK_KEYS,
        )
    )
    entities = get_entity_links(marts) if links is None else links
    return lookup_join(
        entities, per_link, LINK_KEYS, row_id="entity_id", how="inner"
    ).select("mart", "entity_id", "relation", F.inline("leaders"), "related_count")
