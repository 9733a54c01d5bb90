"""Small test corpora. All words and texts are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliospark.sources.scratch import materialize

SYLLABLES = "ka lo mi ne ru sa ti vo ze pé ñu ör ba de fi gu".split()


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(seed: int, count: int) -> str:
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def table(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    """Materialize the rows as a table of three files."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return materialize(spark.createDataFrame(arrow_table).repartition(3))


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: str = ""
) -> DataFrame:
    return with_conflicting_columns(
        table(spark, list(rows), "doc_id long, text string"), clashing
    )


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's own columns."""
    return df.withColumns({name: F.lit("stale") for name in names.split()})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "One"),
    (9005, "ÀB c\x0bD\x1ce \0 😀"),
    (None, generate_prose(901, 40)),
    (None, None),
    (9006, generate_prose(902, 40)),
    (9006, generate_prose(902, 40)),
    (9007, generate_prose(903, 40)),
    (9007, generate_prose(904, 40)),
    (-(2**63), generate_prose(905, 40)),
]
