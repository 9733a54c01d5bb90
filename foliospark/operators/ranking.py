"""Top-N selection over a whole table or per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.functions.text import case_when
from foliospark.operators.numbering import add_group_row_number


def ascending(*columns: Column | str) -> list[Column]:
    return [F.asc_nulls_last(column) for column in columns]


def ranking_order(measure: Column | str, *tie_breakers: Column | str) -> list[Column]:
    """Return a sort order of measure descending, then tie-breakers ascending, with nulls last."""
    return [F.desc_nulls_last(measure), *ascending(*tie_breakers)]


def top_n(frame: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the top `n` rows with their `position`, merging only the top `n` from each task."""
    position = F.row_number().over(Window.orderBy(*order))
    return frame.orderBy(*order).limit(n).select(position.alias("position"), "*")


def top_n_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top `n` rows of each group with their `position`.

    For small `n`, Spark applies the limit before the shuffle, so each task shuffles at most `n`
    rows per group regardless of group size. Larger `n` uses distributed row numbering instead.
    """
    if n <= _get_window_group_limit_threshold(frame):
        position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked_df = frame.withColumn("position", position)
    else:
        ranked_df = add_group_row_number(frame, keys, order, "position")
    return ranked_df.filter(F.col("position") <= n)


def top_n_with_group_limits(
    frame: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    limits: Mapping[tuple, int],
) -> DataFrame:
    """Apply `top_n_per_group` to a small number of groups, with a separate limit per group key.

    Only groups whose limit exceeds Spark's window group limit threshold are fully sorted.
    """
    threshold = _get_window_group_limit_threshold(frame)
    group_limit = case_when(
        (F.array(*keys) == F.lit(list(key)), n) for key, n in limits.items()
    )
    pushdown_limit = max((n for n in limits.values() if n <= threshold), default=0)
    ranked_df = top_n_per_group(
        frame.filter(group_limit <= threshold), keys, order, pushdown_limit
    )
    if (max_limit := max(limits.values(), default=0)) > threshold:
        ranked_df = ranked_df.union(
            top_n_per_group(
                frame.filter(group_limit > threshold), keys, order, max_limit
            )
        )
    return ranked_df.filter(F.col("position") <= group_limit)


def first_per_group(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_group(frame, keys, order, 1).drop("position")


def _get_window_group_limit_threshold(frame: DataFrame) -> int:
    return int(
        frame.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
