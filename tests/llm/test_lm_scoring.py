import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from foliospark.llm import context_counts, lm_scoring
from foliospark.llm import context_mixing as mixing
from foliospark.llm.lm_scoring import score_texts, train_language_model
from foliospark.operators.sizing import BROADCAST_BYTES_CONF
from foliospark.sources.folders import Folder
from tests.expected import new_job_group, count_shuffled_rows, values
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose, words

REPEATED_PHRASE = "ka lo mi ne ru sa ti vo"
TRAINING_ROWS = [
    (i, f"{generate_prose(i, 60)} {REPEATED_PHRASE} {generate_prose(-i, 9)}")
    for i in range(150)
] + EDGE_CASE_ROWS


def tokens(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, TRAINING_ROWS, clashing="word count")
    return train_language_model(docs, coded_words=50, cached_words=200)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**24])
def test_counts_and_base_scores_match_brute_force(
    spark, configure, model, broadcast_bytes
):
    configure(BROADCAST_BYTES_CONF, broadcast_bytes)
    counts = Counter(token for _, text in TRAINING_ROWS for token in tokens(text))
    smoothed_total = counts.total() + len(counts) + 1
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_prose(777, 50)),
        (2, generate_prose(778, 100_000)),
        (3, "x" * 100_000),
    ]

    def expected_row(doc_id, text):
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        return (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
            round(base_score, 4),
        )

    actual = score_texts(
        documents(spark, rows, clashing="score row_no uncached"), model
    ).collect()
    assert Counter((*r[:4], round(r.base_score, 4)) for r in actual) == Counter(
        expected_row(*row) for row in rows
    )
    assert all(-math.inf < row.score < 0 < row.bits_per_byte for row in actual)


def test_context_and_adaptation_improve_scores_independently_per_document(spark, model):
    reversed_phrase = " ".join(reversed(REPEATED_PHRASE.split()))
    texts = [
        REPEATED_PHRASE,
        reversed_phrase,
        f"{reversed_phrase} " * 100,
        REPEATED_PHRASE,
    ]
    known, unseen, repeated, duplicate = sorted(
        score_texts(documents(spark, enumerate(texts)), model).collect()
    )
    assert known.base_score == pytest.approx(unseen.base_score)
    assert known.score > known.base_score + 4 and known.score > unseen.score + 4
    assert repeated.bits_per_byte < unseen.bits_per_byte / 3
    assert known.bits_per_byte == pytest.approx(
        -known.score * math.log2(10) / (len(REPEATED_PHRASE) + 1)
    )
    (isolated,) = score_texts(documents(spark, [(2, texts[2])]), model).collect()
    assert (duplicate.score, isolated.score) == pytest.approx(
        (known.score, repeated.score)
    )


def test_unseen_contexts_do_not_inherit_odds_from_other_contexts(spark, model):
    texts = [f"unseen{i} ka novel{i} lo other{i}" for i in range(200)]
    scores = [
        row.score
        for row in score_texts(documents(spark, enumerate(texts)), model).collect()
    ]
    assert max(scores) == pytest.approx(min(scores))


def test_scoring_training_corpus_shuffles_less_with_same_scores(spark):
    docs = documents(spark, TRAINING_ROWS)
    training_filter = F.col("doc_id") % 7 != 2

    def train_and_score(training_df, **options):
        job_group = new_job_group(spark)
        trained_model = train_language_model(
            training_df, coded_words=5, cached_words=5, **options
        )
        return values(score_texts(docs, trained_model)), count_shuffled_rows(
            spark, job_group
        )

    separate_scores, separate_shuffle_rows = train_and_score(
        docs.filter(training_filter)
    )
    combined_scores, combined_shuffle_rows = train_and_score(
        docs, learn_from=training_filter
    )
    assert (
        len(combined_scores) == len(TRAINING_ROWS)
        and combined_scores == separate_scores
    )
    assert combined_shuffle_rows < 0.9 * separate_shuffle_rows


def test_block_scoring_has_bounded_memory_per_token(spark):
    # Use Zipf-distributed integers as synthetic words to approximate real word frequencies.
    word_ids = np.random.default_rng(3).zipf(1.1, (2_000, 400)) % 10**6
    docs = documents(
        spark, enumerate(" ".join(map(str, text)) for text in word_ids.tolist())
    )
    trained_model = train_language_model(
        spark.createDataFrame(docs.rdd.coalesce(1), docs.schema)
    )
    (block,), coder = (
        trained_model.blocks.toArrow().to_pylist(),
        trained_model.coder.value,
    )
    packed_odds = trained_model.contexts.own_odds(coder.code.paths).toArrow()
    tracemalloc.start()
    try:
        scored = lm_scoring._score_block(
            block, packed_odds, coder, trained_model.contexts.buckets
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scored["n_known"].to_pylist() == [401] * 2_000
    assert peak_bytes < 200 * word_ids.size


def test_training_cleans_up_intermediate_files_and_avoids_large_page_buffers(
    spark, monkeypatch
):
    docs = documents(spark, TRAINING_ROWS)
    writes = []
    original_write = Folder.write
    cleanup_conf = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def record_write(folder, df, compact=False):
        writes.append((folder, compact, spark.conf.get(cleanup_conf)))
        return original_write(folder, df, compact)

    monkeypatch.setattr(Folder, "write", record_write)
    train_language_model(docs)
    folders, compact_flags, cleanup_flags = zip(*writes)
    assert not any(compact_flags)
    assert sum(folder.is_complete() for folder in folders) == 2
    assert set(cleanup_flags) == {"true"} and spark.conf.get(cleanup_conf) == "false"


@pytest.mark.parametrize("pairs_at_once", [4, 10**6])
def test_own_odds_of_long_codes_match_brute_force_for_any_batch_size(
    spark, monkeypatch, pairs_at_once
):
    monkeypatch.setattr(context_counts, "PAIRS_AT_ONCE", pairs_at_once)
    monkeypatch.setattr(context_counts, "PAIRS_PER_DESCENT", 50)
    code = mixing.PrefixCode.for_weights(2.0 ** np.arange(64))

    def generate_pairs(row):
        rng = np.random.default_rng(row["block"])
        contexts = (rng.zipf(1.3, 400) % 50 - 25) * (2**57 + 2**31 - 1)
        return contexts, rng.integers(64, size=400), rng.random(400) < 0.8

    def encode_block(block):
        contexts, symbols, is_counted = generate_pairs({"block": block})
        lengths, nodes, bits = code.spell(symbols)
        return zip(
            np.repeat(contexts, lengths), nodes, bits, np.repeat(is_counted, lengths)
        )

    bit_counts = Counter(step for block in range(5) for step in encode_block(block))
    counts = context_counts.ContextCounts.of(
        spark.range(5).toDF("block"), generate_pairs, 2_000
    )
    packed_odds = counts.own_odds(code.paths, with_paths=False).toArrow()
    lengths, paths = code.paths(np.arange(64))
    for block in range(5):
        contexts, symbols, _ = generate_pairs({"block": block})
        block_odds, sizes = (
            packed_odds.filter(packed_odds["block"].to_numpy() == block),
            lengths[symbols],
        )
        odds, starts = context_counts.unpack_log_odds(
            block_odds, contexts, symbols, sizes, counts.buckets, paths
        )
        actual = np.concatenate(
            [odds[start : start + n] for start, n in zip(starts, sizes)]
        )
        expected = [
            math.log(
                (bit_counts[context, node, True, True] + 4)
                / (bit_counts[context, node, False, True] + 4)
            )
            for context, node, _, _ in encode_block(block)
        ]
        assert actual.tolist() == pytest.approx(expected, rel=1e-3)


def test_running_bit_counts_of_full_codes_match_brute_force():
    rng = np.random.default_rng(4)
    sizes = np.array([700, 0, 1, 40])
    code = mixing.PrefixCode.for_weights(2.0 ** np.arange(64))
    slots = rng.integers(2, size=741)
    symbols = rng.integers(64, size=741)
    lengths, nodes, bits = code.spell(symbols)
    passage_ids = np.repeat(np.arange(4), sizes)
    bit_counts = Counter()
    expected = []
    for key, bit in zip(
        zip(passage_ids.repeat(lengths), slots.repeat(lengths), nodes), bits
    ):
        expected.append((bit_counts[key, False], bit_counts[key, True]))
        bit_counts[key, bit] += 1
    actual = mixing.running_bit_counts(slots, code.paths(symbols)[1], sizes, lengths)
    assert list(zip(*actual)) == expected


def test_context_odds_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(context_counts, "PAIRS_PER_BUCKET", 200)
    code = mixing.PrefixCode.for_weights(np.arange(1, 31))

    def generate_pairs(row):
        rng = np.random.default_rng(row["block"])
        return rng.zipf(1.3, 3_000) % 2**20 << 40, rng.integers(30, size=3_000)

    def encode_block(block):
        contexts, symbols = generate_pairs({"block": block})
        lengths, nodes, bits = code.spell(symbols)
        return list(
            zip(np.repeat(contexts, lengths).tolist(), nodes.tolist(), bits.tolist())
        )

    bit_counts = Counter(step for block in range(4) for step in encode_block(block))
    counts = context_counts.ContextCounts.of(
        spark.range(4).toDF("block"), generate_pairs, 12_000
    )
    packed_odds = counts.odds_for(
        spark.range(3, 6).toDF("block"), generate_pairs, code.paths
    ).toArrow()
    for block in range(3, 6):
        contexts, symbols = generate_pairs({"block": block})
        block_odds, lengths = (
            packed_odds.filter(packed_odds["block"].to_numpy() == block),
            code.spell(symbols)[0],
        )
        odds, starts = context_counts.unpack_log_odds(
            block_odds, contexts, symbols, lengths, counts.buckets
        )
        actual = np.concatenate(
            [odds[start : start + n] for start, n in zip(starts, lengths)]
        )
        expected = [
            math.log(
                (bit_counts[context, node, True] + 4)
                / (bit_counts[context, node, False] + 4)
            )
            for context, node, _ in encode_block(block)
        ]
        assert actual.tolist() == pytest.approx(expected, rel=1e-3)


def test_packed_odds_use_under_five_bytes_per_pair(spark):
    code = mixing.PrefixCode.for_weights(10**6 // np.arange(1, 5_001))

    def generate_pairs(row):
        contexts, symbols = np.random.default_rng(row["block"]).zipf(1.1, (2, 100_000))
        return contexts % 20_000, (symbols - 1) % 5_000

    blocks = spark.range(4).toDF("block")
    counts = context_counts.ContextCounts.of(blocks, generate_pairs, 400_000)
    assert (
        counts.odds_for(blocks, generate_pairs, code.paths).toArrow().nbytes
        < 5 * 400_000
    )


def test_rare_words_are_predicted_from_corpus_and_document_context(spark):
    # Synthetic names, all equally frequent and rarer than the 5,000 common words.
    names = [f"name{i}" for i in range(200)]
    common_text = " ".join(f"common{i}" for i in range(5_000))
    training_texts = [common_text] * 21 + [" ".join(names)] * 20
    model = train_language_model(documents(spark, enumerate(training_texts)))
    texts = [names[:30], names[:30][::-1], names[:4][::-1] * 50, names[::-1]]
    phrase, reversed_phrase, repeated, varied = sorted(
        score_texts(documents(spark, enumerate(map(" ".join, texts))), model).collect()
    )
    assert phrase.base_score == pytest.approx(reversed_phrase.base_score)
    assert repeated.base_score == pytest.approx(varied.base_score)
    assert phrase.total_bits < reversed_phrase.total_bits - 2 * phrase.n_tokens
    assert repeated.total_bits < varied.total_bits - 2 * repeated.n_tokens


@pytest.mark.parametrize("sizes", [[1, 1, 2, 3, 8, 13, 100], [7]])
def test_rank_code_probabilities_match_normalized_weights(sizes):
    weights = np.arange(len(sizes), 0, -1)
    ranks = np.arange(sum(sizes))
    code = mixing.RankCode.for_runs(np.cumsum([0, *sizes]), weights)
    materialized_code = code.among(ranks)
    prefixes = {}
    for rank, weight, length, path in zip(
        ranks, np.repeat(weights, sizes), *code.paths(ranks)
    ):
        _, nodes, bits = materialized_code.spell(np.array([rank]))
        prob_one = 1 / (1 + np.exp(-materialized_code.log_odds[nodes]))
        probability = np.where(bits, prob_one, 1 - prob_one).prod()
        assert probability == pytest.approx(weight / (weights @ sizes), rel=1e-5)
        assert bits.tolist() == [path >> depth & 1 for depth in range(length)]
        for depth, node in enumerate(nodes):
            assert (
                prefixes.setdefault(node, bits[:depth].tolist())
                == bits[:depth].tolist()
            )
    assert len(prefixes) == len(ranks) - 1


def test_partially_cached_rank_odds_match_materialized_code(monkeypatch):
    monkeypatch.setattr(mixing, "CACHED_RANKS", 10)
    code = mixing.RankCode.for_runs(
        np.array([0, 1, 2, 5, 18, 118]), np.arange(5, 0, -1)
    )
    ranks = np.random.default_rng(5).integers(118, size=500)
    materialized_code = code.among(ranks)
    assert (
        code.odds_of(ranks).tolist()
        == materialized_code.log_odds[materialized_code.nodes].tolist()
    )


def test_handles_empty_training_corpus_and_empty_input(spark):
    empty_model = train_language_model(documents(spark, []))
    (row,) = score_texts(
        documents(spark, [(1, " ".join(words(1, 3)))]), empty_model
    ).collect()
    assert tuple(row) == (1, 4, 0, 0, 0, 0, 0, 0)
    assert score_texts(documents(spark, []), empty_model).count() == 0


def test_prefix_code_probabilities_match_normalized_weights():
    weights = np.array([40, 1, 7, 7, 20, 25])
    code = mixing.PrefixCode.for_weights(weights)
    for symbol, weight in enumerate(weights):
        _, nodes, bits = code.spell(np.array([symbol]))
        prob_one = 1 / (1 + np.exp(-code.log_odds[nodes]))
        assert np.where(bits, prob_one, 1 - prob_one).prod() == pytest.approx(
            weight / 100, rel=1e-5
        )


def run_reference_model(slots, gates, bits, initial_weights):
    """Compute the code length bit by bit, mixing one adaptive and one constant predictor."""
    weights = initial_weights.copy()
    corrections = Counter()
    bit_counts = Counter()
    next_weights = weights.copy()
    next_corrections = Counter()
    total_bits = 0.0
    for position, (slot, gate, bit) in enumerate(
        zip(slots, gates, bits.tolist()), start=1
    ):
        inputs = np.array(
            [math.log((bit_counts[slot, True] + 1) / (bit_counts[slot, False] + 1)), 1]
        )
        logit = weights[gate] @ inputs
        prob_one = 1 / (1 + math.exp(-logit - corrections[round(2 * logit)]))
        total_bits -= math.log2(prob_one if bit else 1 - prob_one)
        bit_counts[slot, bit] += 1
        next_weights[gate] += (
            mixing.MIXER_RATE * (bit - 1 / (1 + math.exp(-logit))) * inputs
        )
        next_corrections[round(2 * logit)] += mixing.MAP_RATE * (bit - prob_one)
        if position % mixing.STEP_BITS == 0:
            weights = next_weights.copy()
            corrections = next_corrections.copy()
    return total_bits


def test_vectorized_code_lengths_match_reference_model():
    rng = np.random.default_rng(2)
    sizes = np.array([300, 0, 1, 2_000, 128])
    slots, gates = rng.integers(9, size=(2, sizes.sum()), dtype=np.uint16)
    bits, gates = rng.random(sizes.sum()) < (slots + 0.5) / 9, gates % 2
    weights = np.array([[0.3, 0.1], [0.6, -0.1]])
    adaptive_odds = mixing.log_odds(*mixing.running_bit_counts(slots, bits, sizes), 1)
    actual = mixing.compute_code_lengths(
        [adaptive_odds, np.ones_like(adaptive_odds)], gates, bits, sizes, weights
    )
    passages = zip(
        *[np.split(array, sizes.cumsum()[:-1]) for array in (slots, gates, bits)]
    )
    assert actual == pytest.approx(
        [run_reference_model(*passage, weights) for passage in passages], rel=1e-4
    )
