"""Run the jobs from the command line, with `python -m foliospark` or spark-submit."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from foliospark.assistant.desk import answer_all
from foliospark.functions.dates import Calendar
from foliospark.plans import publish
from foliospark.plans.refresh import STAGES, refresh
from foliospark.queries import all_queries
from foliospark.reports.requests import REPORT_MARTS
from foliospark.retrieval.index import read_index
from foliospark.session import build_session
from foliospark.settings import CALENDAR
from foliospark.sources.feeds import FEEDS, read_input
from foliospark.sources.folders import Folder
from foliospark.sources.lake import Lake
from foliospark.sources.tables import from_rows
from foliospark.streaming.bronze import BronzeStream
from foliospark.streaming.positions import PositionStream
from foliospark.streaming.revenue import RevenueStream
from foliospark.streaming.routes import RouteStream
from foliospark.warehouse.quality import check_table_status
from foliospark.warehouse.star import StoredStarSchema

MAX_DISPLAY_ROWS = 80

PUBLISHERS = {
    "dashboards": lambda lake, star: publish.publish_dashboards(
        lake, star
    ).row_counts(),
    "json": lambda lake, _: publish.column_profile(publish.publish_json(lake)),
    "manifest": lambda lake, _: publish.publish_manifest(lake).groupBy("mart").count(),
    "index": lambda lake, _: publish.publish_index(lake)
    .entries.groupBy("mart")
    .count(),
}

# Each job from its inbox, its own folder, the lake's silver tables and the calendar.
STREAMS = {
    "positions": lambda inbox, folder, silver, _: PositionStream(inbox, folder, silver),
    "revenue": RevenueStream,
    "routes": lambda inbox, folder, *_: RouteStream(inbox, folder),
} | {
    f"bronze_{feed}": lambda inbox, folder, *_, feed=feed: BronzeStream(
        inbox, folder, feed
    )
    for feed in FEEDS
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in all_queries().items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return
    spark = SparkSession.getActiveSession() or build_session(options.master)
    if (result := options.run(spark, options)) is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=60)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build or resume all five layers from a folder of feeds."""
    lake = refresh(
        spark,
        options.feeds,
        options.lake,
        options.run_date,
        options.stop_after,
        options.from_scratch,
        _get_calendar(options),
    )
    return lake.row_counts().orderBy("layer", "table_name")


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List missing and empty warehouse tables."""
    return check_table_status(Lake(spark, options.lake).warehouse)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Publish dashboards, JSON, the chunk manifest or its vector index from the marts."""
    lake = Lake(spark, options.lake)
    return PUBLISHERS[options.what](
        lake, StoredStarSchema(lake, _get_calendar(options))
    )


def _answer(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Answer the question log from the marts and the index."""
    questions = read_input(spark, options.feeds, "questions")
    answers = publish.publish_answers(Lake(spark, options.lake), questions)
    return answers.groupBy("handler", "branch").count()


def _report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write an HTML page for every report request in the question log."""
    questions = read_input(spark, options.feeds, "questions")
    outcomes = publish.publish_reports(Lake(spark, options.lake), questions)
    return outcomes.groupBy("mart", "status").count()


def _page(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the HTML page of one client, advisor, scheme or fund house, or of the firm."""
    return publish.publish_report(Lake(spark, options.lake), options.mart, options.id)


def _ask(spark: SparkSession, options: argparse.Namespace) -> None:
    """Answer the given questions, and write the pages of any reports among them."""
    lake = Lake(spark, options.lake)
    rows = [
        (number, "chat", text, None) for number, text in enumerate(options.questions)
    ]
    asked = from_rows(
        spark, rows, "question_id bigint, channel string, text string, reply string"
    )
    answers = answer_all(asked, lake.mart, read_index(lake.root / "index")).collect()
    if any(row.handler == "report" for row in answers):
        publish.publish_reports(lake, asked)
    for row in sorted(answers):
        print(f"> {options.questions[row.question_id]}\n{row.answer}\n")


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Take in the files that have arrived in an inbox since the last time."""
    lake = Lake(spark, options.lake)
    inbox = Folder(spark, options.inbox)
    folder = lake.root / "streams" / options.job
    job = STREAMS[options.job](inbox, folder, lake.silver, _get_calendar(options))
    job.start(options.every).awaitTermination()
    return job.read()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run one ready-made query straight from a folder of feeds."""
    result = all_queries()[options.name](spark, options.feeds)
    if options.output is None:
        return result
    result.write.parquet(options.output)
    return spark.read.parquet(options.output)


def _get_calendar(options: argparse.Namespace) -> Calendar:
    return Calendar(*options.calendar) if options.calendar else CALENDAR


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliospark", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the ready-made queries.")

    def command(run, dated: bool = False) -> argparse.ArgumentParser:
        sub = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        sub.set_defaults(run=run)
        if dated:
            sub.add_argument(
                "--calendar",
                nargs=2,
                type=date.fromisoformat,
                metavar=("FIRST", "LAST"),
                help=f"days reported on; {CALENDAR.first_day} to {CALENDAR.last_day} if not set",
            )
        return sub

    sub = command(_refresh, dated=True)
    sub.add_argument("feeds")
    sub.add_argument("lake")
    sub.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    sub.add_argument("--stop-after", choices=STAGES)
    sub.add_argument(
        "--from-scratch", action="store_true", help="redo a date's finished tables"
    )

    command(_check).add_argument("lake")

    sub = command(_publish, dated=True)
    sub.add_argument("what", choices=PUBLISHERS)
    sub.add_argument("lake")

    for run in (_answer, _report):
        sub = command(run)
        sub.add_argument("feeds", help="the folder with questions.parquet")
        sub.add_argument("lake")

    sub = command(_page)
    sub.add_argument("lake")
    sub.add_argument("mart", choices=REPORT_MARTS)
    sub.add_argument("id", type=int, nargs="?")

    sub = command(_ask)
    sub.add_argument("lake")
    sub.add_argument("questions", nargs="+")

    sub = command(_stream, dated=True)
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("inbox", help="a folder with one subfolder per feed")
    sub.add_argument("lake")
    sub.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )

    sub = command(_query)
    sub.add_argument("name", choices=all_queries(), metavar="name")
    sub.add_argument("feeds")
    sub.add_argument("--output", help="a new folder to store the result in")
    return parser
