"""Test data builders. All names, tax codes, contact details and trades are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliospark.sources.feeds import FEEDS, SCHEMAS
from foliospark.sources.tables import LazyTables, Tables

NON_NULL_COLUMNS = {"received_at", "asked_at", "channel", "question_id", "vec_id"}
DEFAULTS = {"received_at": "2026-07-01", "asked_at": "2026-07-01", "channel": "chat"}


def table(columns: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts; dates and decimals may be given as strings."""
    schema = _arrow_schema(columns)
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    rows_with_defaults = [DEFAULTS | row for row in dict_rows]
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.type) for f in schema}
        for row in rows_with_defaults
    ]
    return pa.Table.from_pylist(typed_rows, schema)


def make_df(spark: SparkSession, columns: str, rows: list) -> DataFrame:
    return spark.createDataFrame(table(columns, rows), columns)


def feed(spark: SparkSession, name: str, rows: list) -> DataFrame:
    return make_df(spark, SCHEMAS[name], rows)


def feeds(spark: SparkSession, **rows: list) -> Tables:
    """Return all eleven feeds; unspecified feeds are empty."""
    return LazyTables(FEEDS, lambda name: feed(spark, name, rows.get(name, [])))


def questions(
    spark: SparkSession, *texts: str | None, channel: str = "chat"
) -> DataFrame:
    """Build a question log, using each text's zero-based index as its ID."""
    rows = [
        {"question_id": index, "text": text, "channel": channel}
        for index, text in enumerate(texts)
    ]
    return feed(spark, "questions", rows)


def write_inputs(directory: Path, **rows: list) -> str:
    """Write all input tables as Parquet and return the directory; unspecified tables are empty."""
    directory.mkdir(exist_ok=True)
    for name, columns in SCHEMAS.items():
        pq.write_table(
            table(columns, rows.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def investor(client_id, name="Asha", advisor_id=None, **overrides) -> dict:
    client_fields = {
        "client_id": client_id,
        "client_name": name,
        "advisor_id": advisor_id,
    }
    return client_fields | {"pan": f"{client_id or 0:010d}"} | overrides


def scheme(
    scheme_id, name="Oak Fund", amc_id=1, amc_name="Oak House", **overrides
) -> dict:
    amc_fields = {"amc_id": amc_id, "amc_name": amc_name}
    return (
        {"scheme_id": scheme_id, "scheme_name": name, "expense_ratio": 1}
        | amc_fields
        | overrides
    )


def make_purchase(
    transaction_id, folio_id=1, scheme_id=1, day=None, units=1, amount=10, **overrides
) -> dict:
    ids = {
        "transaction_id": transaction_id,
        "folio_id": folio_id,
        "scheme_id": scheme_id,
    }
    return (
        ids
        | {"transaction_date": day, "units": units, "amount": amount, "nav": 10}
        | overrides
    )


def redemption(
    redemption_id, folio_id=1, scheme_id=1, day=None, units=1, amount=10, **overrides
) -> dict:
    ids = {"redemption_id": redemption_id, "folio_id": folio_id, "scheme_id": scheme_id}
    return (
        ids
        | {"redemption_date": day, "redeemed_units": units, "redeemed_amount": amount}
        | overrides
    )


def write_dirty_copy(source: Path, target: Path) -> None:
    """Copy the input tables, injecting nulls and duplicate feed rows and randomizing row order."""
    rng = random.Random(7)

    def inject_nulls(row: dict, null_rate: float) -> dict:
        preserved_columns = {
            name for name in row if name in NON_NULL_COLUMNS or rng.random() > null_rate
        }
        return {
            name: value if name in preserved_columns else None
            for name, value in row.items()
        }

    for name in SCHEMAS:
        original = pq.read_table(source / f"{name}.parquet")
        rows = [inject_nulls(row, 0.02) for row in original.to_pylist()]
        if name in FEEDS:
            duplicates = rng.sample(rows, len(rows) // 10)
            rows += duplicates + [inject_nulls(row, 0.3) for row in duplicates]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, original.schema), target / f"{name}.parquet"
        )


@cache
def _arrow_schema(columns: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(columns))


def _coerce_value(value: object, data_type: pa.DataType) -> object:
    if value is None:
        return None
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if isinstance(value, str) and pa.types.is_temporal(data_type):
        return (date if pa.types.is_date(data_type) else datetime).fromisoformat(value)
    return value
