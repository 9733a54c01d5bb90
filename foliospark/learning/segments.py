"""Client segmentation by purchase, SIP and redemption behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.learning.training import repartition_and_sort
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables
from foliospark.warehouse.holdings import client_trades

AMOUNT_SOURCE_TABLES = {
    "purchase_amount": "purchases",
    "sip_amount": "sip_installments",
    "redeemed_amount": "redemptions",
}
BEHAVIOUR_FEATURES = ("purchase_count", *AMOUNT_SOURCE_TABLES)


def build_behaviour_features(silver: Tables) -> DataFrame:
    """Compute the purchase count and purchase, SIP and redemption totals per investor in silver."""
    totals = (
        client_trades(silver)
        .groupBy("client_id")
        .agg(
            F.count_if(F.col("feed") == "purchases").alias("purchase_count"),
            *[
                F.sum(F.when(F.col("feed") == feed, F.abs("cost_delta")))
                .cast("double")
                .alias(name)
                for name, feed in AMOUNT_SOURCE_TABLES.items()
            ],
        )
    )
    return (
        silver["investors"]
        .select("client_id")
        .join(totals, "client_id", "left")
        .fillna(0)
    )


def segment_clients(
    features: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Add a 1-based `segment` column using k-means on log-transformed, standardised features."""
    clients = materialize(features)
    log_features = [F.log1p(name) for name in BEHAVIOUR_FEATURES]
    # Round off floating-point noise, which varies with task completion order.
    means, stddevs = clients.agg(
        F.array(*[F.round(F.avg(feature), 8) for feature in log_features]),
        F.array(*[F.round(F.stddev_pop(feature), 8) for feature in log_features]),
    ).first()
    if not any(stddevs):
        return clients.withColumn("segment", F.lit(1))

    scaled_features = [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    dataset = clients.withColumn("features", array_to_vector(F.array(*scaled_features)))
    estimator = KMeans(k=num_segments, seed=seed, initSteps=4, maxIter=30, tol=0.02)
    model = estimator.fit(repartition_and_sort(dataset, "client_id"))
    segment = (F.col("prediction") + 1).alias("segment")
    return model.transform(dataset).select(*clients.columns, segment)
