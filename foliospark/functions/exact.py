"""Decimal arithmetic without implicit precision loss.

Values stay decimal through every layer, so sums don't depend on row order and selling every
unit leaves exactly zero. Spark silently reduces the scale of a result whose precision could exceed
38 digits; the types below are the widest that avoid this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    StructField,
    StructType,
)

UNITS_TYPE = "decimal(19,4)"
MONEY_TYPE = "decimal(31,2)"
VALUE_TYPE = "decimal(37,8)"


def market_value(units: str, price: str) -> Column:
    """Return units times price, preserving all eight decimal places."""
    return (F.col(units).cast(UNITS_TYPE) * F.col(price)).cast(VALUE_TYPE)


def gain(value: str, cost: str) -> Column:
    """Return market value minus cost, preserving all eight decimal places."""
    return F.col(value).cast(VALUE_TYPE) - F.col(cost).cast(MONEY_TYPE)


def rounded_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide with HALF_UP rounding; return null unless the denominator is positive.

    Decimal division already rounds, and double rounding would turn 0.00499996 into 0.01.
    Truncating the quotient to `scale + 1` decimal places ensures it is rounded only once.
    """
    scale_factor = 10 ** (scale + 1)
    scaled = numerator * scale_factor
    truncated = (scaled - scaled % denominator) / denominator
    return F.when(denominator > 0, F.round(truncated / scale_factor, scale))


def gain_percent(value: str, cost: str) -> Column:
    """Compute the percentage return on cost to two decimal places; 0 unless cost is positive."""
    percent = rounded_ratio(gain(value, cost) * 100, F.col(cost), 2)
    return F.when(F.col(cost) > 0, percent).otherwise(0)


def or_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str) -> Column:
    return or_zero(F.sum(value))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimals, including nested ones, to double. Use as the last step before output."""
    casts = {
        field.name: F.col(field.name).cast(target_type)
        for field in df.schema
        if (target_type := _replace_decimal_types(field.dataType)) != field.dataType
    }
    return df.withColumns(casts)


def _replace_decimal_types(data_type: DataType) -> DataType:
    if isinstance(data_type, DecimalType):
        return DoubleType()
    if isinstance(data_type, ArrayType):
        return ArrayType(
            _replace_decimal_types(data_type.elementType), data_type.containsNull
        )
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(f.name, _replace_decimal_types(f.dataType), f.nullable)
                for f in data_type
            ]
        )
    return data_type
