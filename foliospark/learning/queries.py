"""Entry points that train and apply each model on a folder of input feeds."""

from pyspark.sql import DataFrame, SparkSession

from foliospark.learning.attrition import build_plan_features, score_plans
from foliospark.learning.segments import build_behaviour_features, segment_clients
from foliospark.learning.topics import predict_topics
from foliospark.settings import LAST_TRADING_DAY
from foliospark.sources.feeds import read_input
from foliospark.warehouse.silver import read_silver


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute behaviour features and assign each client to one of five k-means segments."""
    return segment_clients(build_behaviour_features(read_silver(spark, folder)))


def sip_stop_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each recurring plan's stop probability for attrition monitoring."""
    return score_plans(
        build_plan_features(read_silver(spark, folder), LAST_TRADING_DAY)
    )


def question_topic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each question's topic, covering phrasings that the keyword rules miss."""
    return predict_topics(read_input(spark, folder, "questions"))
