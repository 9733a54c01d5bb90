"""Attrition model that predicts which recurring plans (SIPs) are stopped."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions.text import case_when
from foliospark.learning.training import repartition_and_sort, is_held_out
from foliospark.operators.joins import lookup_join
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables

CATEGORICAL_FEATURES = ("category_name", "risk_level", "risk_category")
NUMERIC_FEATURES = (
    "log_amount",
    "plan_years",
    "log_plan_years",
    "client_years",
    "risk_score",
)
NUM_HASHED_FEATURES = 4_096


def build_plan_features(silver: Tables, as_of: date) -> DataFrame:
    """Build plan, client and scheme features for each plan. Status is used only for the label."""

    def years_since(date_col: str, max_years: int) -> Column:
        years = F.datediff(F.lit(as_of), date_col) / 365.25
        return F.when(years.between(0, max_years), years)

    clients = silver["investors"].select(
        "client_id", "dob", "risk_category", "risk_score"
    )
    schemes = silver["schemes"].select("scheme_id", "category_name", "risk_level")
    folios = silver["folios"].select("folio_id", "client_id")
    folio_clients = lookup_join(folios, clients, "client_id", row_id="folio_id")
    plans = lookup_join(
        silver["sip_registrations"], folio_clients, "folio_id", row_id="sip_id"
    )
    status = F.upper("status")
    plan_years = years_since("start_date", 50)
    return lookup_join(plans, schemes, "scheme_id", row_id="sip_id").select(
        "sip_id",
        case_when([(status == "STOPPED", True), (status == "ACTIVE", False)]).alias(
            "stopped"
        ),
        is_held_out("sip_id").alias("held_out"),
        F.log("sip_amount").alias("log_amount"),
        plan_years.alias("plan_years"),
        F.log(plan_years + 0.1).alias("log_plan_years"),
        years_since("dob", 120).alias("client_years"),
        F.col("risk_score").cast("double"),
        *CATEGORICAL_FEATURES,
    )


def score_plans(features: DataFrame) -> DataFrame:
    """Predict each plan's `stop_probability` with a logistic regression fit on the training set.

    Missing numeric features are imputed with the training mean. If the training set has fewer than
    two classes, no model can be fit and every plan gets the Laplace-smoothed stop rate.
    """
    plans = materialize(features)
    is_training = F.col("stopped").isNotNull() & ~F.col("held_out")
    train_count, stopped_count, *means = (
        plans.filter(is_training)
        .agg(
            F.count("*"),
            F.count_if("stopped"),
            *[F.round(F.avg(name), 6) for name in NUMERIC_FEATURES],
        )
        .first()
    )
    if 0 < stopped_count < train_count:
        imputed = plans.fillna(
            {name: mean or 0.0 for name, mean in zip(NUMERIC_FEATURES, means)}
        )
        hasher = FeatureHasher(
            inputCols=[*NUMERIC_FEATURES, *CATEGORICAL_FEATURES],
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
        )
        dataset = hasher.transform(imputed).withColumn(
            "label", F.col("stopped").cast("double")
        )
        # Reduce regularisation as the training set grows.
        estimator = LogisticRegression(
            regParam=min(0.1, 20 / train_count), maxIter=30, tol=1e-4
        )
        model = estimator.fit(
            repartition_and_sort(dataset.filter(is_training), "sip_id")
        )
        plans = model.transform(dataset)
        probability = F.round(vector_to_array("probability")[1], 6)
    else:
        probability = F.lit((stopped_count + 1) / (train_count + 2))
    return plans.select(
        "sip_id", "stopped", "held_out", probability.alias("stop_probability")
    )
