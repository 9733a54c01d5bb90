"""Text chunk and vector search queries over an input feed folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.marts.build import read_marts, materialize_marts
from foliospark.sources.feeds import read_input
from foliospark.sources.tables import union_all

STORED_DIMENSIONS = 64
