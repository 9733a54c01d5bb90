"""DataFrame conventions shared by the corpus operators.

A document table has an integer `doc_id` and a `text`. Operators that return their input rows pack
them into a single struct during processing, so input columns cannot clash with intermediate ones.
"""

import pickle

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.operators.sizing import get_input_bytes

# Inputs in this size range benefit from multiple tasks but often consist of a single row group.
SMALL_INPUT_BYTES_RANGE = range(2**20, 24 * 2**20)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select `doc_id`, `text` and any extra columns, replacing null text with an empty string."""
    texts = docs.select(
        F.col("doc_id").cast("long"), or_empty("text").alias("text"), *extra_columns
    )
    return repartition_if_small(texts)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores. Large inputs keep their file-based partitions."""
    if get_input_bytes(df) in SMALL_INPUT_BYTES_RANGE:
        return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    return df


def row_struct() -> Column:
    """Pack all input columns into a struct named `row`."""
    return F.struct("*").alias("row")


def unpack_row_with_columns(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack `row` and add columns, replacing any input column of the same name."""
    passthrough_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in passthrough_names],
        *[column.alias(name) for name, column in new_columns.items()],
    )


def fold_id(num_folds: int) -> Column:
    """Return a document's fold from the CRC-32 of its id as a string, or null for a null id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object together with its classes, so executors need no copy of this package."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
