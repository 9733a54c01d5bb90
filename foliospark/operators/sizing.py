"""Broadcast and partitioning heuristics based on a DataFrame's input size."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession

BROADCAST_BYTES_CONF = "spark.foliospark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20
BYTES_PER_TASK = 128 * 2**20

# The size that Spark reports for an input without statistics.
UNKNOWN_BYTES = 2**63 - 1


def get_input_bytes(frame: DataFrame) -> int:
    """Return the total input size from file listings, without running a Spark job."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether `frame` can be broadcast, assuming it has no more rows than its inputs."""
    threshold = frame.sparkSession.conf.get(
        BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES)
    )
    return get_input_bytes(frame) <= int(threshold)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_growth(
    frame: DataFrame, *keys: Column | str, growth: int = 1
) -> DataFrame:
    """Repartition ahead of a step that multiplies data size or cost by about `growth`.

    Adaptive query execution sizes tasks by their input, so it would assign a small input with a
    large fan-out to a single task. `keys` should differ from the previous shuffle's keys, or Spark
    reuses that shuffle and its coalesced partitions instead.
    """
    return frame.repartition(estimate_task_count(frame, growth), *keys)


def estimate_task_count(frame: DataFrame, growth: int) -> int:
    """Estimate the tasks needed for a step that multiplies the input size by `growth`."""
    spark = frame.sparkSession
    input_bytes = get_input_bytes(frame)
    has_stats = input_bytes < UNKNOWN_BYTES
    num_tasks = (
        ceil(input_bytes * growth / BYTES_PER_TASK)
        if has_stats
        else get_shuffle_partitions(spark)
    )
    return max(num_tasks, spark.sparkContext.defaultParallelism)


def ensure_parallelism(frame: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition for expensive per-row work, unless the file scan already yields enough tasks."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_for_growth(frame, *keys)
        if get_input_bytes(frame) < cores * BYTES_PER_TASK
        else frame
    )
