"""Mart metadata for downstream consumers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType


@dataclass(frozen=True)
class MartSpec:
    """A mart's SQL name, reconciliation control column, and entity name and ID columns."""

    title: str
    control: str
    name: str | None = None
    entity_id: str | None = None


MARTS = {
    "client": MartSpec(
        "client_portfolio_summary", "current_value", "client_name", "client_id"
    ),
    "advisor": MartSpec(
        "advisor_performance", "total_aum", "advisor_name", "advisor_id"
    ),
    "scheme": MartSpec("scheme_performance", "total_aum", "scheme_name", "scheme_id"),
    "revenue": MartSpec("revenue", "total_revenue", "advisor_name"),
    "sip": MartSpec("sip_analytics", "total_sip_amount", "scheme_name"),
    "redemption": MartSpec("redemption_analytics", "redeemed_amount", "scheme_name"),
    "amc": MartSpec("amc_business", "total_aum", "amc_name", "amc_id"),
    "executive": MartSpec("executive_dashboard", "total_aum"),
}

# Marts with one row per client, advisor, scheme or AMC.
ENTITY_MARTS = {name: spec for name, spec in MARTS.items() if spec.entity_id}


def get_entity_mart(name: str) -> MartSpec:
    if name not in ENTITY_MARTS:
        raise ValueError(
            f"unknown mart {name!r}; choose one of {', '.join(ENTITY_MARTS)}"
        )
    return ENTITY_MARTS[name]


def get_metric_columns(df: DataFrame) -> list[str]:
    """Return the names of a mart's numeric columns, excluding IDs."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and not field.name.endswith("_id")
    ]
