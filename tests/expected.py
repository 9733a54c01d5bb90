"""Helpers to compute expected results from the SQL definitions and compare Spark output to them."""

import math
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal
from io import StringIO
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from foliospark.definitions import definitions, final_select, resolve_dependencies
from foliospark.sources.feeds import SCHEMAS


class SqlReference:
    """Runs the SQL definitions in DuckDB over a folder of input tables, each at most once."""

    def __init__(self, folder: str):
        self._database = duckdb.connect()
        self._computed: set[str] = set()
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            self._database.read_parquet(str(files)).create_view(table)

    def table(self, name: str) -> pa.Table:
        for step in resolve_dependencies(name):
            if step not in self._computed:
                self._database.execute(f"CREATE TABLE {step} AS {definitions()[step]}")
                self._computed.add(step)
        return self._database.sql(final_select(name)).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.table(name).to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and with a tolerance for doubles."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names
    flat_cols = [
        field.name for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    assert [actual[name].type for name in flat_cols] == [
        expected[name].type for name in flat_cols
    ]
    assert actual.num_rows == expected.num_rows

    doubles_last = sorted(
        flat_cols, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    sort_keys = [(name, "ascending") for name in doubles_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
        for index, (actual_value, expected_value) in enumerate(pairs):
            assert _is_close(actual_value, expected_value), (
                f"{name}: {actual.slice(index, 1).to_pylist()} "
                f"instead of {expected.slice(index, 1).to_pylist()}"
            )


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (all by default) as sorted tuples, or scalars for a single column.

    Nulls sort first. Decimals are converted to floats and dates to ISO strings.
    """

    def to_primitive(value: object) -> object:
        if isinstance(value, Decimal):
            return float(value)
        return value.isoformat() if isinstance(value, date) else value

    selected_df = df.select(*columns) if columns else df
    rows = [tuple(map(to_primitive, row)) for row in selected_df.collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def new_job_group(spark) -> str:
    group_id = uuid4().hex
    spark.sparkContext.setJobGroup(group_id, "counted by a test")
    return group_id


def count_shuffled_rows(spark, group_id: str) -> int:
    """Return the total number of shuffle records written by a job group."""
    sc = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def assert_only_equi_joins(df: DataFrame) -> None:
    plan = get_query_plan(df)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
