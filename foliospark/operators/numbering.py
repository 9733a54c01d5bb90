"""Global row numbers and running aggregates without a single-partition sort.

Each operator splits the rows into ordered partitions, computes local results in parallel, and then
adds the offset from the preceding partitions. Only one summary row per partition is gathered.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliospark.functions.exact import or_zero
from foliospark.operators.joins import lookup_join
from foliospark.operators.sizing import get_shuffle_partitions
from foliospark.sources.scratch import materialize

# A block spans 2**12 ids and a range 2**26 blocks, which leaves 2**26 ranges for 64-bit ids.
BLOCK_BITS = 12
RANGE_BITS = 26

# Each bitmask covers 2**6 consecutive ids. MAX_MASKS is the approximate limit on masks broadcast.
MASK_BITS = 6
MAX_MASKS = 2**21


def number_by_id(
    frame: DataFrame,
    id_column: str,
    name: str,
    sections: Sequence[str] = (),
    ids: DataFrame | None = None,
) -> DataFrame:
    """Add row numbers 1 to N as the first column, ordered by a unique integer id.

    Rows are partitioned by the id's high bits, so no sampling or materialization is needed, and
    the block size bounds each window partition regardless of skew. `sections` are non-null,
    low-cardinality columns that sort before the id, which need only be unique within a section.
    `ids` is an optional DataFrame with the same ids that is cheaper to count.
    """
    block_window = Window.partitionBy(*sections, "_block").orderBy(id_column)
    local_df = _with_block(frame, id_column).withColumn(
        name, F.row_number().over(block_window)
    )
    ids_df = _with_block(frame if ids is None else ids, id_column)
    numbered_df = _add_block_offsets(local_df, name, ids_df, F.lit(1), sections)
    return numbered_df.select(name, *frame.columns)


def number_in_place(
    frame: DataFrame, id_column: str, name: str, sections: Sequence[str], ids: DataFrame
) -> DataFrame:
    """Add the same row numbers as `number_by_id` without shuffling `frame`.

    `ids` must be non-null and cheap to read: they are scanned eagerly and encoded as broadcast
    bitmasks. A row's number is the count of set bits up to and including its own. Falls back to
    `number_by_id` if too many masks are needed.
    """
    id_value = F.col(id_column).cast("bigint")
    mask_keys = [*sections, "_mask_no"]
    mask_index = F.shiftright(id_value, MASK_BITS)
    bit_index = F.pmod(id_value, 2**MASK_BITS).cast("int")
    indexed_df = ids.withColumn("_mask_no", mask_index)
    if (
        indexed_df.agg(F.approx_count_distinct(F.xxhash64(*mask_keys))).first()[0]
        > MAX_MASKS
    ):
        return number_by_id(frame, id_column, name, sections, ids)

    id_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    masks_df = materialize(
        indexed_df.groupBy(*mask_keys).agg(F.bit_or(id_bit).alias("_mask"))
    )
    id_count = F.bit_count("_mask")
    offsets_df = running_total_by_id(
        masks_df, ["_mask_no"], id_count, "_end", sections
    ).select(*mask_keys, "_mask", (F.col("_end") - id_count).alias("_start"))
    prefix_bits = F.call_function(
        "shiftleft", F.col("_mask"), 2**MASK_BITS - 1 - bit_index
    )
    return (
        frame.withColumn("_mask_no", mask_index)
        .join(F.broadcast(offsets_df), mask_keys, "left")
        .select(
            (F.col("_start") + F.bit_count(prefix_bits)).alias(name), *frame.columns
        )
    )


def running_total_by_id(
    frame: DataFrame,
    order: Sequence[str],
    amount: Column,
    name: str,
    sections: Sequence[str] = (),
) -> DataFrame:
    """Add a running total of `amount` in the given order, with nulls first.

    The first `order` column must be an integer id with few rows per value. `sections` sort before
    the id, as in `number_by_id`.
    """
    bucketed_df = _with_block(frame, order[0])
    block_window = Window.partitionBy(*sections, "_block").orderBy(*order)
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    local_df = bucketed_df.withColumn(name, F.sum(amount).over(running_window))
    totals_df = _add_block_offsets(local_df, name, bucketed_df, amount, sections)
    return totals_df.select(*frame.columns, name)


def add_global_row_number(
    frame: DataFrame, order: Sequence[Column | str], name: str, compact: bool = False
) -> DataFrame:
    """Add row numbers 1 to N as the first column, for any total ordering.

    The rows are shuffled once and materialized once. `compact` makes the files smaller.
    """
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    sorted_df = frame.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    # The lower 33 bits of monotonically_increasing_id are the row index within the partition.
    position_columns = {
        "_slice": F.spark_partition_id(),
        name: F.monotonically_increasing_id() % 2**33 + 1,
    }
    partitioned_df = materialize(sorted_df.withColumns(position_columns), compact)
    counts_df = partitioned_df.groupBy("_slice").agg(F.max(name).alias(name))
    return _combine_preceding_partitions(
        partitioned_df, counts_df, F.sum, _add_offset
    ).select(name, *frame.columns)


def add_group_row_number(
    frame: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    """Number the rows of each group from 1, supporting groups too large for a single task."""
    numbered_df = add_global_row_number(frame, [*keys, *order], name).withColumn(
        "_group", F.struct(*keys)
    )
    offsets_df = numbered_df.groupBy("_group").agg((F.min(name) - 1).alias("_start"))
    return (
        lookup_join(numbered_df, offsets_df, "_group", row_id=name)
        .withColumn(name, F.col(name) - F.col("_start"))
        .select(*frame.columns, name)
    )


def running_totals(
    frame: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total of each non-null amount, including the current row."""
    return _running_aggregate(frame, order, amounts, F.sum, _add_offset)


def forward_fill(
    frame: DataFrame, order: Sequence[Column | str], column: str
) -> DataFrame:
    """Replace each null in `column` with the last preceding non-null value."""
    return _running_aggregate(
        frame,
        order,
        {column: F.col(column)},
        lambda value: F.last(value, ignorenulls=True),
        lambda earlier, own: F.coalesce(own, earlier),
    )


def _with_block(frame: DataFrame, id_column: str) -> DataFrame:
    """Add the id's `_block` and `_range`. Null ids get a block that sorts first."""
    block = F.coalesce(
        F.shiftright(F.col(id_column).cast("bigint"), BLOCK_BITS), F.lit(-(2**63))
    )
    return frame.withColumns(
        {"_block": block, "_range": F.shiftright(block, RANGE_BITS)}
    )


def _add_block_offsets(
    rows: DataFrame,
    name: str,
    amounts_df: DataFrame,
    amount: Column,
    sections: Sequence[str],
) -> DataFrame:
    """Offset column `name` by the total `amount` of preceding ranges and blocks in the same range.

    One window computes both levels: each range's blocks form a window partition, and the range
    totals form another.
    """
    range_keys = [*sections, "_range"]
    block_keys = [*range_keys, "_block"]
    is_block = F.col("_block").isNotNull()
    offset_window = Window.partitionBy(F.when(is_block, F.struct(*range_keys))).orderBy(
        *block_keys
    )
    prefix_sums_df = (
        amounts_df.groupingSets([block_keys, range_keys], *block_keys)
        .agg(F.sum(amount).alias("_amount"))
        .select(
            *block_keys,
            (F.sum("_amount").over(offset_window) - F.col("_amount")).alias("_earlier")
        )
    )
    range_offsets_df = prefix_sums_df.filter(~is_block).selectExpr(
        *range_keys, "_earlier AS _before_range"
    )
    offsets_df = (
        prefix_sums_df.filter(is_block)
        .join(range_offsets_df, range_keys)
        .selectExpr(*sections, "_block", "_before_range + _earlier AS _start")
    )
    return rows.join(offsets_df, [*sections, "_block"]).withColumn(
        name, F.col("_start") + F.col(name)
    )


def _running_aggregate(
    frame: DataFrame,
    order: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running associative aggregate in the given order.

    Spark resamples range partition boundaries for every job, so the partitioned rows are
    materialized before being read twice.
    """
    partition_window = Window.partitionBy("_slice").orderBy(*order)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggregates = {
        name: aggregate(value).over(running_window) for name, value in values.items()
    }
    num_partitions = get_shuffle_partitions(frame.sparkSession)
    partitioned_df = materialize(
        frame.repartitionByRange(num_partitions, *order)
        .withColumn("_slice", F.spark_partition_id())
        .repartitionById(num_partitions, "_slice")
        .withColumns(
            {
                **local_aggregates,
                "_is_last": F.lead("_slice").over(partition_window).isNull(),
            }
        )
    )
    summaries_df = partitioned_df.filter("_is_last").select("_slice", *values)
    return _combine_preceding_partitions(
        partitioned_df.drop("_is_last"), summaries_df, aggregate, combine
    )


def _combine_preceding_partitions(
    partitioned_df: DataFrame,
    summaries_df: DataFrame,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine each row's values with the aggregated summaries of all preceding partitions."""
    value_columns = summaries_df.drop("_slice").columns
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prefix = F.struct(
        *[
            aggregate(F.col(name)).over(preceding_window).alias(name)
            for name in value_columns
        ]
    )
    # The limit drops no rows; it gives the optimizer a row bound for the gather and broadcast.
    bounded_df = summaries_df.orderBy("_slice").limit(
        get_shuffle_partitions(partitioned_df.sparkSession)
    )
    prefixes_df = bounded_df.select("_slice", prefix.alias("_earlier"))
    return (
        partitioned_df.join(F.broadcast(prefixes_df), "_slice")
        .withColumns(
            {
                name: combine(F.col("_earlier")[name], F.col(name))
                for name in value_columns
            }
        )
        .drop("_slice", "_earlier")
    )


def _add_offset(earlier: Column, own: Column) -> Column:
    return or_zero(earlier) + own
