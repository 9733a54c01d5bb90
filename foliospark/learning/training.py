"""Shared utilities for model training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.operators.sizing import repartition_for_growth

HOLDOUT_MODULUS = 5


def is_held_out(id_col: str) -> Column:
    """Flag holdout rows, which are scored for evaluation but excluded from training."""
    return F.col(id_col) % HOLDOUT_MODULUS == 0


def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort within partitions by `keys`, so that a seeded fit is reproducible."""
    return repartition_for_growth(df, *keys).sortWithinPartitions(*keys)
