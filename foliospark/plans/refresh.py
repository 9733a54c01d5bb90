"""Resumable nightly refresh from source files to marts."""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from foliospark.functions.dates import Calendar
from foliospark.marts.build import build_mart_tables
from foliospark.marts.catalog import MARTS
from foliospark.session import parallel_map
from foliospark.settings import CALENDAR
from foliospark.sources.feeds import FEEDS, validate_input_schema, read_feeds
from foliospark.sources.folders import Folder
from foliospark.sources.lake import Lake, Layer
from foliospark.sources.tables import LazyTables, Tables
from foliospark.warehouse.bronze import add_lineage
from foliospark.warehouse.dimensions import DIMENSION_KEYS, build_dimension_tables
from foliospark.warehouse.facts import FACT_KEYS, FactBuilder
from foliospark.warehouse.quality import check_table_status
from foliospark.warehouse.silver import build_silver_tables_for_write
from foliospark.warehouse.star import StoredStarSchema

log = logging.getLogger(__name__)

STAGES = ("raw", "bronze", "silver", "dimensions", "facts", "marts")


class IncompleteWarehouseError(RuntimeError):
    """Raised when marts cannot be built because a warehouse table is missing."""


@dataclass(frozen=True)
class Stage:
    """A set of independent tables and the layer they are written to."""

    layer: Layer
    names: Collection[str]
    tables: Callable[[], Tables]


def refresh(
    spark: SparkSession,
    folder: str,
    target: str,
    run_date: date,
    stop_after: str | None = None,
    from_scratch: bool = False,
    calendar: Calendar = CALENDAR,
) -> Lake:
    """Refresh the lake at `target` from the feeds in `folder`.

    Each fully written table gets a completion marker for the run, which is removed on overwrite.
    Rerunning the same `run_date` therefore writes only unfinished tables and downstream stages.
    Changing `calendar` rebuilds from the dimensions onward, and `from_scratch` rebuilds everything.
    `stop_after` names the last of `STAGES` to run.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(
            f"unknown stage {stop_after!r}; choose one of {', '.join(STAGES)}"
        )
    lake = Lake(spark, target)
    lake.ensure_layers()

    def build_marts() -> Tables:
        validate_warehouse(lake.warehouse)
        return build_mart_tables(StoredStarSchema(lake, calendar), run_date)

    stages = (
        Stage(lake.raw, FEEDS, lambda: read_validated_feeds(spark, folder)),
        Stage(lake.bronze, FEEDS, lambda: build_bronze_tables(lake.raw)),
        Stage(lake.silver, FEEDS, lambda: build_silver_tables_for_write(lake.bronze)),
        Stage(
            lake.warehouse,
            DIMENSION_KEYS,
            lambda: build_dimension_tables(spark, lake.bronze, lake.silver, calendar),
        ),
        Stage(
            lake.warehouse,
            FACT_KEYS,
            FactBuilder(lake.silver, lake.warehouse, stored=True).tables,
        ),
        Stage(lake.mart, MARTS, build_marts),
    )
    run_folder, marker = _get_or_create_run(lake, run_date, from_scratch)
    for name, stage in zip(STAGES, stages):
        if name == "dimensions":
            marker += f"_{calendar.first_day}_{calendar.last_day}"
        written = _run_stage(stage, marker, attempts=run_folder / name)
        log.info("%s: stored %d of %d tables", name, len(written), len(stage.names))
        marker += f"_{len((run_folder / name).subfolders())}"
        if name == stop_after:
            break
    return lake


def read_validated_feeds(spark: SparkSession, folder: str) -> Tables:
    """Validate all schemas before reading the feeds, so an invalid feed overwrites no tables."""
    parallel_map(spark, lambda feed: validate_input_schema(spark, folder, feed), FEEDS)
    return read_feeds(spark, folder)


def build_bronze_tables(raw: Tables) -> Tables:
    return LazyTables(FEEDS, lambda feed: add_lineage(raw[feed], feed))


def write_dimensions(lake: Lake, feeds: Tables, calendar: Calendar = CALENDAR) -> None:
    """Write the silver tables and the dimensions, skipping raw and bronze."""
    lake.silver.write_all(build_silver_tables_for_write(feeds))
    lake.warehouse.write_all(
        build_dimension_tables(lake.spark, feeds, lake.silver, calendar)
    )


def write_facts(lake: Lake) -> None:
    """Write fact tables from silver, resolving surrogate keys against the stored dimensions."""
    lake.warehouse.write_all(
        FactBuilder(lake.silver, lake.warehouse, stored=True).tables()
    )


def validate_warehouse(warehouse: Layer) -> None:
    """Log a warning for empty tables and raise `IncompleteWarehouseError` for missing ones."""
    status = dict(
        check_table_status(warehouse).select("table_name", "status").collect()
    )
    if empty := [name for name in status if status[name] == "empty"]:
        log.warning("empty warehouse tables: %s", ", ".join(empty))
    if missing := [name for name in status if status[name] == "missing"]:
        raise IncompleteWarehouseError(
            f"missing warehouse tables: {', '.join(missing)}"
        )


def _get_or_create_run(
    lake: Lake, run_date: date, from_scratch: bool
) -> tuple[Folder, str]:
    """Return the folder and completion marker of the date's latest run, creating one if needed."""
    runs_folder = lake.root / "_runs" / str(run_date)
    run_number = len(runs_folder.subfolders())
    if from_scratch or run_number == 0:
        run_number += 1
        (runs_folder / str(run_number)).create()
    return runs_folder / str(run_number), f"_REFRESHED_{run_date}_{run_number}"


def _run_stage(stage: Stage, marker: str, attempts: Folder) -> list[str]:
    """Write the stage's pending tables in parallel and return their names.

    The attempt is recorded first. Downstream markers include the attempt count, so downstream
    tables are invalidated before any of their inputs change, even if the run is interrupted.
    """
    folder = stage.layer.folder

    def is_finished(name: str) -> bool:
        return name in stage.layer and (folder / name).has(marker)

    pending = [name for name in stage.names if not is_finished(name)]
    if pending:
        tables = stage.tables()
        (attempts / str(len(attempts.subfolders()) + 1)).create()

        def write_table(name: str) -> None:
            stage.layer.write(name, tables[name])
            (folder / name).mark(marker)

        parallel_map(folder.spark, write_table, pending)
    return pending
