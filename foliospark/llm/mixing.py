"""Corpus sampling to target mixture weights using iterative proportional fitting (raking).

Documents are stratified into cells by source, language, topic or any other columns. Cell token
counts are raked until each column's marginals match its targets (Deming and Stephan, 1940). Each
document is then sampled with probability equal to its cell's ratio of target to available tokens.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.frames import or_empty, unpack_row_with_columns, row_struct
from foliospark.operators.joins import lookup_join
from foliospark.sources.scratch import materialize

MAX_SWEEPS = 500
TOLERANCE = 1e-10
# Clip the scaling factors, which would otherwise diverge when targets conflict.
FACTOR_RANGE = (1e-12, 1e12)
DRAW_BITS = 53
CONTENT_WORD_BYTES = 6


@dataclass(frozen=True)
class Tempered:
    """Weight each value by its token count raised to `exponent`: 1 is proportional, 0 uniform."""

    exponent: float


MixTarget = Mapping[str | None, float] | Tempered

# Weight sources equally and partially upweight underrepresented languages and topics.
BALANCED_TARGETS = {
    "source": Tempered(0),
    "lang": Tempered(0.7),
    "topic": Tempered(0.7),
}


def sample_mixture(
    docs: DataFrame,
    targets: Mapping[str, MixTarget],
    token_share: float = 0.5,
    seed: int = 0,
    max_cells: int = 500_000,
) -> DataFrame:
    """Add a calibrated sampling `probability` and a `selected` flag to every input row.

    `docs` must contain `doc_id`, `n_tokens` and the columns named in `targets`. A target maps
    column values, cast to string, to relative weights; omitted values are never sampled. The sample
    contains about `token_share` of all tokens. Sampling is without replacement, so a value with too
    few tokens is fully selected and the shortfall is redistributed to the other values by weight.
    If targets for different columns conflict, the column listed first takes precedence.

    Only per-cell totals are collected to the driver. Exceeding `max_cells` raises `ValueError`.

    Null is treated as a regular value, and null or negative token counts as 0. Sampling hashes
    `seed` and `doc_id`, so it is deterministic and rows with equal or null IDs share a random value.
    Input columns with the same name as an output column are replaced. Empty input produces empty
    output.
    """
    if not targets or not 0 <= token_share <= 1:
        raise ValueError("name at least one target, and a token_share between 0 and 1")
    rows = docs.select(
        row_struct(),
        "doc_id",
        F.array(*[F.col(name).cast("string") for name in targets]).alias("cell"),
        F.greatest("n_tokens", F.lit(0)).alias("tokens"),
    )
    cell_totals = (
        rows.groupBy("cell").agg(F.sum("tokens")).orderBy("cell").take(max_cells + 1)
    )
    if len(cell_totals) > max_cells:
        raise ValueError(f"{', '.join(targets)} form more than {max_cells} cells")

    cells = [row[0] for row in cell_totals]
    token_counts = np.array([row[1] for row in cell_totals], float)
    probabilities = rake(
        cells, token_counts, list(targets.values()), token_share * token_counts.sum()
    )
    sampling_rates = pa.table(
        {"cell": pa.array(cells, pa.list_(pa.string())), "probability": probabilities}
    )
    rows_with_rates = lookup_join(
        rows,
        materialize(docs.sparkSession.createDataFrame(sampling_rates)),
        "cell",
        "doc_id",
    )
    random_value = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - DRAW_BITS)
        / 2.0**DRAW_BITS
    )
    return unpack_row_with_columns(
        rows_with_rates,
        probability=F.col("probability"),
        selected=random_value < F.col("probability"),
    )


def rake(
    cells: Sequence[Sequence],
    token_counts: np.ndarray,
    targets: Sequence[MixTarget],
    budget: float,
) -> np.ndarray:
    """Fit each cell's sampling probability as a product of per-column factors, capped at 1."""
    marginals = [
        _compute_target_marginal([cell[i] for cell in cells], token_counts, target)
        for i, target in enumerate(targets)
    ]
    rates = np.prod(
        [weights[codes] > 0 for codes, weights in marginals], axis=0, dtype=float
    )
    target_totals = [
        _allocate_budget(weights, np.bincount(codes, token_counts * rates), budget)
        for codes, weights in marginals
    ]
    factors = [np.ones(len(target_tokens)) for target_tokens in target_totals]
    for _ in range(MAX_SWEEPS):
        prev_probabilities = np.minimum(rates, 1)
        for (codes, _), target_tokens, factor in reversed(
            list(zip(marginals, target_totals, factors))
        ):
            expected_tokens = np.bincount(codes, token_counts * np.minimum(rates, 1))
            adjustment = np.divide(
                target_tokens,
                expected_tokens,
                out=np.ones(len(target_tokens)),
                where=expected_tokens > 0,
            )
            adjustment = np.clip(factor * adjustment, *FACTOR_RANGE) / factor
            factor *= adjustment
            rates *= adjustment[codes]
        if np.allclose(
            np.minimum(rates, 1), prev_probabilities, rtol=0, atol=TOLERANCE
        ):
            break
    return np.minimum(rates, 1)


def with_tokens_and_topic(docs: DataFrame, num_topics: int = 8) -> DataFrame:
    """Add `n_tokens` (the word count) and a coarse `topic` for corpora without topic labels.

    Words are hashed into `num_topics` buckets, and each text is assigned the bucket with the most
    long words, breaking ties by lowest index. Null and empty texts get 0 tokens and topic 0.
    """

    def compute_features(texts: pa.Array) -> pa.Array:
        chunks = [
            _tokens_and_topic(chunk, num_topics) for chunk in arrays.slice_texts(texts)
        ]
        return pa.concat_arrays(chunks)

    features = F.arrow_udf(compute_features, "struct<n_tokens: long, topic: int>")(
        or_empty("text")
    )
    rows = docs.select(row_struct(), features.alias("found"))
    return unpack_row_with_columns(
        rows, n_tokens=F.col("found.n_tokens"), topic=F.col("found.topic")
    )


def select_balanced_sample(
    docs: DataFrame, token_share: float = 0.5, seed: int = 0
) -> DataFrame:
    """Return the rows `sample_mixture` selects for `BALANCED_TARGETS`, keeping the input schema."""
    annotated = with_tokens_and_topic(
        docs.select(row_struct(), "doc_id", "text", "source", "lang")
    )
    return unpack_row_with_columns(
        sample_mixture(
            annotated.drop("text"), BALANCED_TARGETS, token_share, seed
        ).filter("selected")
    )


def _tokens_and_topic(texts: pa.Array, num_topics: int) -> pa.StructArray:
    words = arrays.split_words(texts)
    text_topic_keys = words.owners() * num_topics + (
        words.hashes() % np.uint64(num_topics)
    ).astype(np.int64)
    topic_counts = np.bincount(
        text_topic_keys, words.lengths() >= CONTENT_WORD_BYTES, len(texts) * num_topics
    )
    topic = topic_counts.reshape(len(texts), num_topics).argmax(axis=1).astype(np.int32)
    return pa.StructArray.from_arrays([words.counts(), topic], ["n_tokens", "topic"])


def _compute_target_marginal(
    values: list, token_counts: np.ndarray, target: MixTarget
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's category code and the target weight of each category."""
    value_to_code = {value: code for code, value in enumerate(dict.fromkeys(values))}
    codes = np.array([value_to_code[value] for value in values], np.int64)
    if isinstance(target, Tempered):
        return (
            codes,
            np.maximum(np.bincount(codes, token_counts), 1.0) ** target.exponent,
        )
    if not all(0 <= weight < np.inf for weight in target.values()):
        raise ValueError("target weights must be finite and not negative")
    return codes, np.array([target.get(value, 0) for value in value_to_code], float)


def _allocate_budget(
    weights: np.ndarray, available: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate the budget by weight, capping at available tokens and redistributing the excess."""
    capacity = available.astype(float)
    is_active = weights > 0
    while is_active.any():
        allocation = (
            weights * (budget - available[~is_active].sum()) / weights[is_active].sum()
        )
        is_exhausted = is_active & (allocation >= available)
        if not is_exhausted.any():
            return np.where(is_active, allocation, capacity)
        is_active &= ~is_exhausted
    return capacity
