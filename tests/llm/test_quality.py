import numpy as np
import pyarrow as pa
import pytest

from foliospark.llm import quality
from foliospark.llm.quality import (
    classify_quality,
    drop_low_quality_documents,
    fit_quality_model,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    documents,
    generate_prose,
    table,
    words,
)


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    tokens = words(seed, 80 + seed % 50)
    return [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(tokens[:2] * 50)][
        seed % 3
    ]


TEXTS = [
    generate_corrupted_text(i) if i % 4 == 0 else generate_prose(i, 20 + 3 * i)
    for i in range(200)
]
LABELS = [(i, int(i % 4 != 0)) for i in range(120)]


def labels(spark, rows):
    return table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def model(spark):
    dirty_labels = [*LABELS, *LABELS[:9], (None, 1), (150, None), (151, 7), (5000, 0)]
    docs = documents(
        spark, [*enumerate(TEXTS), *EDGE_CASE_ROWS], clashing="quality point"
    )
    return fit_quality_model(docs, labels(spark, dirty_labels))


def test_classifies_unlabelled_documents_correctly(spark, model):
    docs = documents(spark, list(enumerate(TEXTS))[120:], clashing="score")
    expected = {(i, int(i % 4 != 0)): 1 for i in range(120, 200)}
    assert (
        collect_multiset(classify_quality(docs, model), "doc_id", "predicted")
        == expected
    )
    retained_rows = collect_multiset(
        drop_low_quality_documents(docs, model), "doc_id", "score"
    )
    assert retained_rows == {
        (i, "stale"): 1 for i, is_high_quality in expected if is_high_quality
    }


def test_log_densities_match_regularized_gaussian_formula(model):
    features = quality.compute_text_statistics(pa.array(TEXTS[:120]))
    scale = np.sqrt(features.var(axis=0) + quality.VARIANCE_FLOOR)
    class_features = [
        features[[label == k for _, label in LABELS]] / scale for k in (0, 1)
    ]
    pooled_cov = (
        sum(len(rows) * np.cov(rows.T, bias=True) for rows in class_features) / 120
    )
    for rows, density in zip(class_features, (model.poor, model.good)):
        blended_cov = 0.9 * np.cov(rows.T, bias=True) + 0.1 * pooled_cov
        ridge = 0.2 * np.trace(blended_cov) / len(blended_cov) + quality.VARIANCE_FLOOR
        covariance = 0.8 * blended_cov + ridge * np.eye(len(blended_cov))
        centered = features / scale - rows.mean(0)
        mahalanobis = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        constant = np.log((len(rows) + 1) / 122) - np.log(scale).sum()
        expected = constant - (np.linalg.slogdet(covariance)[1] + mahalanobis) / 2
        assert density.log_density(features) == pytest.approx(expected, rel=1e-6)


def test_scores_edge_case_and_very_long_texts_individually(spark, model):
    corrupted_text = generate_prose(1, 3_000) + generate_corrupted_text(1) * 4_000
    rows = [*EDGE_CASE_ROWS, (1, corrupted_text), (2, generate_prose(1, 3_000))]
    scored = classify_quality(documents(spark, rows), model).collect()
    scores = {row.text: row.score for row in scored}
    assert len(scored) == len(rows) and all(
        0 <= scores[r.text] == r.score <= 1 for r in scored
    )
    assert (
        scores[None] == scores[""]
        and scores[corrupted_text] < 0.3 <= scores[generate_prose(1, 3_000)]
    )


@pytest.mark.parametrize("rows, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, rows, score):
    docs = documents(spark, enumerate(TEXTS[:5]))
    scored = classify_quality(docs, fit_quality_model(docs, labels(spark, rows)))
    assert [row.score for row in scored.collect()] == pytest.approx([score] * 5)


def test_empty_input_returns_no_rows(spark, model):
    assert classify_quality(documents(spark, []), model).collect() == []
