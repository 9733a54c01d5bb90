import numpy as np
import pytest
from pyspark.sql import functions as F

from foliospark.learning.attrition import build_plan_features, score_plans
from foliospark.learning.queries import (
    client_segments,
    question_topic_model,
    sip_stop_model,
)
from foliospark.learning.segments import (
    BEHAVIOUR_FEATURES,
    build_behaviour_features,
    segment_clients,
)
from foliospark.learning.topics import predict_topics
from foliospark.settings import LAST_TRADING_DAY
from foliospark.warehouse.silver import build_silver_tables, read_silver
from tests.expected import values
from tests.firm import SAMPLE_FIRM
from tests.samples import feed, feeds, investor


def test_segments_are_compact_and_deterministic(spark, data_root):
    segments_df = client_segments(spark, str(data_root / "sf0.01"))
    clients = segments_df.toPandas()
    points = np.log1p(clients[list(BEHAVIOUR_FEATURES)].to_numpy(float))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = clients["segment"].to_numpy() - 1
    assert set(labels) == set(range(5))

    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.mean(
            np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1) == labels
        )
        > 0.97
    )
    assert np.square(points - centroids[labels]).sum() < 0.3 * np.square(points).sum()
    assert values(
        segment_clients(segments_df.drop("segment").repartition(3))
    ) == values(segments_df)


def test_behaviour_features_aggregate_all_trades_per_client(spark):
    assert values(
        build_behaviour_features(build_silver_tables(feeds(spark, **SAMPLE_FIRM)))
    ) == [
        (1, 2, 70, 40, 10),
        (2, 1, 10, 0, 15),
        (3, 1, 30, 0, 0),
        (4, 1, 10, 0, 0),
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_clients_without_trades_share_one_segment(spark, count):
    silver = build_silver_tables(
        feeds(spark, investors=[investor(i) for i in range(count)])
    )
    assert (
        values(segment_clients(build_behaviour_features(silver)), "segment")
        == [1] * count
    )


def test_stop_model_auc_and_calibration_on_held_out_plans(spark, data_root):
    plans = sip_stop_model(spark, str(data_root / "sf0.1")).toPandas()
    assert plans["stop_probability"].between(0, 1).all()
    held_out = plans[plans["held_out"] & plans["stopped"].notna()]
    scores = held_out["stop_probability"].to_numpy()
    stopped = held_out["stopped"].to_numpy(bool)
    assert np.mean(scores[stopped, None] > scores[~stopped]) > 0.67
    assert scores.mean() == pytest.approx(stopped.mean(), abs=0.04)


def test_held_out_labels_do_not_leak_into_stop_model(spark, untidy):
    features_df = build_plan_features(read_silver(spark, untidy), LAST_TRADING_DAY)
    flipped_df = features_df.withColumn(
        "stopped", F.col("stopped") != F.col("held_out")
    )
    scores = values(score_plans(features_df), "sip_id", "stop_probability")
    assert values(score_plans(flipped_df), "sip_id", "stop_probability") == scores
    assert all(score is not None for _, score in scores)


@pytest.mark.parametrize("status, score", [(None, 1 / 2), ("stopped", 2 / 3)])
def test_plans_are_scored_with_fewer_than_two_training_classes(spark, status, score):
    silver = build_silver_tables(
        feeds(spark, sip_registrations=[{"sip_id": 1, "status": status}])
    )
    scored_df = score_plans(build_plan_features(silver, LAST_TRADING_DAY))
    assert values(scored_df, "stop_probability") == [score]


def test_topic_model_accuracy_on_held_out_questions(spark, data_root):
    predictions = question_topic_model(spark, str(data_root / "sf0.01")).toPandas()
    held_out = predictions[predictions["held_out"] & predictions["topic"].notna()]
    assert predictions["predicted_topic"].notna().all()
    assert np.mean(held_out["topic"] == held_out["predicted_topic"]) > 0.9


@pytest.mark.parametrize(
    "labels, predictions",
    [
        ((None, None), {None}),
        (("sip", None), {"sip"}),
        (("sip", "amc"), {"sip", "amc"}),
    ],
)
def test_topics_come_only_from_training_labels(spark, labels, predictions):
    # The questions are synthetic test data; question 5 is held out.
    texts = {
        1: "monthly plans",
        2: "fund houses",
        3: " MONTHLY Plans\n",
        4: "?!",
        5: "unseen",
    }
    topics = {1: labels[0], 2: labels[1], 5: "client"}
    rows = [
        {"question_id": id_, "text": texts[id_], "topic": topics.get(id_)}
        for id_ in texts
    ]
    predictions_df = predict_topics(feed(spark, "questions", rows))
    actual = dict(values(predictions_df, "question_id", "predicted_topic"))
    assert set(actual.values()) == predictions
    assert actual[1] == actual[3] == labels[0]
