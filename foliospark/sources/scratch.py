"""Intermediate results stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from foliospark.sources.folders import Folder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def create_scratch_folder(spark: SparkSession) -> Folder:
    """Create an empty folder shared by all executors and deleted when the application exits."""
    return Folder(spark, get_checkpoint_root(spark)).create_temporary(
        f"foliospark-{uuid4().hex}"
    )


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write the DataFrame to scratch storage to compute it once and truncate its lineage.

    The Parquet copy also enables column pruning and gives accurate size statistics for joins.
    """
    return create_scratch_folder(df.sparkSession).write(df, compact)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    return tempfile.gettempdir()
