"""Text scoring with a context-mixing language model.

Each text is tokenized into lowercase words plus an end token. Tokens are encoded with a prefix code
over the full vocabulary, where all out-of-vocabulary (OOV) words share one symbol. Each code bit is
predicted by mixing five predictors: corpus-level unigram, bigram and trigram models, and adaptive
unigram and bigram models of the preceding text. The vocabulary and context counts grow with the
corpus, so they are kept in tables.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from math import log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.context_counts import HALF_BITS, ContextCounts, unpack_log_odds
from foliospark.llm.context_mixing import (
    STEP_BITS,
    RankCode,
    codes_to_bits,
    compute_code_lengths,
    running_bit_counts,
    log_odds,
)
from foliospark.llm.frames import broadcast_with_code, select_id_and_text
from foliospark.operators.numbering import add_global_row_number
from foliospark.sources.scratch import materialize, create_scratch_folder

# Words are never empty, so the empty string is a safe end-of-text marker.
END_TOKEN = b""

# Longer words are looked up with a join instead of being broadcast.
MAX_CACHED_WORD_BYTES = 64

# Adaptive state resets after this many tokens, which bounds memory regardless of text length.
PASSAGE_TOKENS = 2**14
TOKENS_PER_CHUNK = 2**14
TOKENS_PER_MIXING_BATCH = 6 * TOKENS_PER_CHUNK
SCORING_SLICE_BYTES = 6 * 2**20
COUNTING_SLICE_BYTES = 16 * 2**20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

TEXT_SMOOTHING = 1.0
LEADING_BITS = 4
NUM_GATES = 4
INITIAL_WEIGHTS = (0.2, 0.6, 0.2, 0.2, 0.1)


class _Block(NamedTuple):
    """A batch of complete texts. `sizes` holds token counts; `codes` indexes into `word_ranks`."""

    sizes: np.ndarray
    codes: np.ndarray
    word_ranks: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "_Block":
        cached_ranks = arrays.unpack_varints(row["rank_steps"]).cumsum()
        ranks = np.append(cached_ranks, arrays.unpack_varints(row["joined_ranks"]))
        codes = arrays.unpack_varints(row["codes"]).astype(np.int32)
        return cls(np.array(row["n_tokens"]), codes, ranks)

    def before(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag `values` by one token within each text, using `fill_value` for the first token."""
        shifted = np.roll(values, 1)
        shifted[arrays.sizes_to_offsets(self.sizes)[:-1]] = fill_value
        return shifted

    def contexts(self, unknown: int) -> np.ndarray:
        """Return the bigram context keys of all tokens, followed by their trigram context keys.

        Each preceding word's rank is packed into one half of the key, so keys never collide.
        """
        start_rank = unknown + 1
        prev_ranks = self.before(self.word_ranks[self.codes], start_rank)
        return np.concatenate(
            [
                prev_ranks,
                (self.before(prev_ranks, start_rank) + 1) << HALF_BITS | prev_ranks,
            ]
        )

    def pairs(self, unknown: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the keys from `contexts` and the rank of the token that follows each one."""
        return self.contexts(unknown), np.tile(self.word_ranks[self.codes], 2)

    def passages(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of passages as (text indices, passage sizes, token indices)."""
        passages_per_text = -(-self.sizes // PASSAGE_TOKENS)
        text_indices = arrays.sizes_to_parent_indices(passages_per_text)
        offsets_in_text = (
            arrays.concat_ranges(np.zeros_like(passages_per_text), passages_per_text)
            * PASSAGE_TOKENS
        )
        starts = arrays.sizes_to_offsets(self.sizes)[text_indices] + offsets_in_text
        sizes = np.minimum(self.sizes[text_indices] - offsets_in_text, PASSAGE_TOKENS)
        # Passages in a batch are processed in lockstep, so group them by similar length.
        size_order = np.argsort(sizes)
        text_indices = text_indices[size_order]
        starts = starts[size_order]
        sizes = sizes[size_order]
        for batch in arrays.slice_by_size(sizes, TOKENS_PER_MIXING_BATCH):
            yield text_indices[batch], sizes[batch], arrays.concat_ranges(
                starts[batch], sizes[batch]
            )


@dataclass(frozen=True)
class _Coder:
    """Model state that is broadcast to the executors.

    `words` and `ranks` hold the cached vocabulary. `counts` has one frequency per run of ranks in
    `code`, shared by all words in that run. The last rank is reserved for OOV words.
    """

    words: pa.Array
    ranks: np.ndarray
    counts: np.ndarray
    code: RankCode

    @property
    def unknown(self) -> int:
        return int(self.code.edges[-1]) - 1


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `vocabulary` holds each training `word` with its `count` and `rank`.

    `blocks` holds the tokens of all input `docs`, including rows excluded from training.
    """

    vocabulary: DataFrame
    contexts: ContextCounts
    train_tokens: int
    distinct_tokens: int
    coder: Broadcast
    docs: DataFrame
    blocks: DataFrame


def train_language_model(
    docs: DataFrame,
    coded_words: int = 4_096,
    cached_words: int = 2**17,
    learn_from: Column | bool = True,
) -> LanguageModel:
    """Train a model by counting tokens and bit contexts over full texts, including duplicate rows.

    The `coded_words` most frequent tokens get their own Huffman code. Other tokens share a code
    with words of the same frequency and are distinguished by suffix bits. The ranks of the
    `cached_words` most frequent tokens are broadcast, purely to avoid joining them. Frequency ties
    are broken by word in ascending order. Null texts are treated as empty. With no training texts,
    every token has probability 1.

    Only rows where `learn_from` is true are counted. This gives the same model as filtering first,
    but lets scoring of the same `docs` reuse their tokens and contexts.
    """
    if not 0 <= coded_words <= min(cached_words, 2**16):
        raise ValueError("coded_words must be at most cached_words and at most 65,536")
    texts = _flag_training_texts(docs, learn_from)
    spark = docs.sparkSession
    training_texts = texts.filter("is_learnt").select("text")
    partial_counts = training_texts.mapInArrow(_count_tokens, "word binary, count long")
    scratch = create_scratch_folder(spark)
    with _eager_shuffle_cleanup(spark):
        word_counts = scratch.write(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        # Avoid compact files: each task would need a page buffer far larger than its word data.
        ranked_words = add_global_row_number(
            word_counts, [F.desc("count"), "word"], "rank"
        )
    scratch.remove()
    vocabulary = ranked_words.withColumn("rank", F.col("rank") - 1)
    # Safe to collect: n tokens have fewer than sqrt(2n) distinct word frequencies.
    count_histogram = (
        vocabulary.groupBy("count").agg(F.count("*").alias("words")).toArrow()
    )
    counts, run_sizes = (
        column.to_numpy()
        for column in count_histogram.sort_by([("count", "descending")])
    )
    total_tokens = int(counts @ run_sizes)
    vocab_size = int(run_sizes.sum())

    is_cached = (F.col("rank") < cached_words) & (
        F.length("word") <= MAX_CACHED_WORD_BYTES
    )
    cached_vocab = vocabulary.filter(is_cached).select("word", "rank").toArrow()
    run_offsets = arrays.sizes_to_offsets(np.append(run_sizes, 1))
    edges = np.union1d(run_offsets, np.arange(min(coded_words, vocab_size) + 1))
    counts = np.append(counts, 0)[
        np.searchsorted(run_offsets, edges[:-1], side="right") - 1
    ]
    coder = _Coder(
        words=cached_vocab["word"].combine_chunks().cast(pa.binary()),
        ranks=cached_vocab["rank"].to_numpy(),
        counts=counts,
        code=RankCode.for_runs(edges, counts + 1),
    )

    broadcast_coder = broadcast_with_code(spark, coder)
    blocks = _build_ranked_blocks(texts, vocabulary, broadcast_coder)
    contexts = ContextCounts.of(
        blocks, partial(_extract_training_pairs, unknown=vocab_size), 2 * total_tokens
    )
    return LanguageModel(
        vocabulary, contexts, total_tokens, vocab_size, broadcast_coder, docs, blocks
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score the full text of each input row, returning its `doc_id` and the metrics below.

    `n_tokens` is the token count and `n_known` the in-vocabulary token count. `score` is the
    model's log10 probability, and `base_score` is that of a Laplace-smoothed unigram baseline.
    `total_bits` is the negative log2 probability, and `bits_per_byte` divides it by the text's
    byte length plus one for the end token.

    Scores depend only on the text and the model, so null and duplicate IDs are safe and identical
    texts get identical scores. A null text is treated as empty and contains only the end token.
    Other columns are ignored. Empty input produces empty output.
    """
    broadcast_coder = model.coder
    smoothed_total = model.train_tokens + model.distinct_tokens + 1

    def get_code_paths(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return broadcast_coder.value.code.paths(ranks)

    if docs is model.docs:
        blocks = model.blocks
        odds = model.contexts.own_odds(get_code_paths, with_paths=False)
    else:
        blocks = _build_ranked_blocks(
            _flag_training_texts(docs, False), model.vocabulary, broadcast_coder
        )
        extract_pairs = partial(_extract_pairs, unknown=model.distinct_tokens)
        odds = model.contexts.odds_for(
            blocks, extract_pairs, get_code_paths, with_paths=False
        )
    num_buckets = model.contexts.buckets
    cogrouped = blocks.groupBy("block").cogroup(odds.groupBy("block"))
    scored = cogrouped.applyInArrow(
        lambda block, packed_odds: _score_block(
            *block.to_pylist(), packed_odds, broadcast_coder.value, num_buckets
        ),
        "doc_id long, n_bytes long, n_tokens long, n_known long, logs double, score double",
    )
    total_bits = (0 - F.col("score")) / log10(2)
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * log10(smoothed_total)).alias("base_score"),
        "score",
        total_bits.alias("total_bits"),
        (total_bits / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _flag_training_texts(docs: DataFrame, learn_from: Column | bool) -> DataFrame:
    return select_id_and_text(
        docs, F.lit(learn_from).eqNullSafe(True).alias("is_learnt")
    )


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes instead of at garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def _iter_text_slices(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices, releasing unused Arrow memory after each one.

    Arrow's pool otherwise retains freed memory, making it unavailable to the worker's later tasks.
    """
    for batch in arrays.slice_batches(batches, limit):
        yield batch
        pa.default_memory_pool().release_unused()


def _tokenize(texts: pa.Array) -> arrays.TokenizedTexts:
    words = arrays.split_words(texts)
    return arrays.TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _iter_text_slices(batches, COUNTING_SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.vocabulary, "count": np.bincount(tokens.codes)}
        )


def _build_ranked_blocks(
    texts: DataFrame, vocabulary: DataFrame, shared: Broadcast
) -> DataFrame:
    """Build one row per `block` of texts, joining the vocabulary to rank uncached words."""
    tokenized = texts.mapInArrow(
        partial(_split_into_blocks, shared=shared),
        """doc_id array<long>, n_bytes array<long>, n_tokens array<long>, is_learnt array<boolean>,
           codes binary, rank_steps binary, uncached array<binary>""",
    )
    scratch = create_scratch_folder(texts.sparkSession)
    with _eager_shuffle_cleanup(texts.sparkSession):
        blocks = scratch.write(
            tokenized.withColumn("block", F.monotonically_increasing_id())
        )
        joined_ranks = (
            blocks.select("block", F.posexplode("uncached").alias("place", "word"))
            .join(vocabulary.hint("shuffle_hash"), "word")
            .select(F.col("block").alias("found_in"), "place", "rank")
        )
        blocks_with_counts = blocks.withColumn("uncached", F.size("uncached"))
        schema = blocks.drop("uncached").withColumn("joined_ranks", F.lit(b"")).schema
        cogrouped = blocks_with_counts.groupBy("block").cogroup(
            joined_ranks.groupBy("found_in")
        )
        ranked_blocks = materialize(
            cogrouped.applyInArrow(
                lambda block, matches: _attach_joined_ranks(
                    block, matches, shared.value
                ),
                schema,
            )
        )
    scratch.remove()
    return ranked_blocks


def _attach_joined_ranks(block: pa.Table, matches: pa.Table, coder: _Coder) -> pa.Table:
    ranks = np.full(block["uncached"][0].as_py(), coder.unknown)
    ranks[matches["place"].to_numpy()] = matches["rank"].to_numpy()
    packed = pa.array([arrays.pack_varints(ranks)])
    return block.drop_columns("uncached").append_column("joined_ranks", packed)


def _split_into_blocks(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Tokenize texts into blocks, looking up ranks for cached words and listing uncached words.

    Words are sorted by rank, so frequent words get small codes and uncached words come last.
    """
    coder: _Coder = shared.value
    cached_ranks = np.append(coder.ranks, coder.unknown)
    for batch in _iter_text_slices(batches, SCORING_SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        cache_indices = pc.index_in(tokens.vocabulary, value_set=coder.words).fill_null(
            len(coder.words)
        )
        ranks = cached_ranks[cache_indices.to_numpy()]
        sorted_ranks, rank_order = arrays.sort_with_indices(ranks, "stable")
        rank_deltas = np.diff(sorted_ranks[sorted_ranks < coder.unknown], prepend=0)
        yield pa.record_batch(
            {
                "doc_id": _to_singleton_list(batch["doc_id"]),
                "n_bytes": _to_singleton_list(
                    arrays.byte_lengths(batch["text"]).astype(np.int64)
                ),
                "n_tokens": _to_singleton_list(tokens.counts()),
                "is_learnt": _to_singleton_list(batch["is_learnt"]),
                "codes": [
                    arrays.pack_varints(
                        arrays.invert_permutation(rank_order)[tokens.codes]
                    )
                ],
                "rank_steps": [arrays.pack_varints(rank_deltas)],
                "uncached": _to_singleton_list(
                    tokens.vocabulary.filter(ranks == coder.unknown)
                ),
            }
        )


def _to_singleton_list(values: np.ndarray | pa.Array) -> pa.ListArray:
    return arrays.to_list_array(values, np.array([len(values)]))


def _extract_pairs(row: dict, unknown: int) -> tuple[np.ndarray, np.ndarray]:
    return _Block.of(row).pairs(unknown)


def _extract_training_pairs(
    row: dict, unknown: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return *_extract_pairs(row, unknown), np.tile(
        np.repeat(row["is_learnt"], row["n_tokens"]), 2
    )


def _score_block(
    row: dict, packed_odds: pa.Table, coder: _Coder, num_buckets: int
) -> pa.Table:
    block = _Block.of(row)
    is_known = (block.word_ranks < coder.unknown).astype(np.int64)
    log_counts = np.log10(coder.counts[coder.code.run_of(block.word_ranks)] + 1)
    sum_per_text = partial(
        np.add.reduceat, indices=arrays.sizes_to_offsets(block.sizes)[:-1]
    )
    return pa.table(
        {
            "doc_id": pa.array(row["doc_id"], pa.int64()),
            "n_bytes": row["n_bytes"],
            "n_tokens": block.sizes,
            "n_known": sum_per_text(is_known[block.codes]),
            "logs": sum_per_text(log_counts[block.codes]),
            "score": 0
            - _compute_text_bits(block, packed_odds, coder, num_buckets) * log10(2),
        }
    )


def _compute_text_bits(
    block: _Block, packed_odds: pa.Table, coder: _Coder, num_buckets: int
) -> np.ndarray:
    """Compute each text's code length in bits.

    The gate selects mixer weights by bit position (leading or not) and context (seen or unseen).
    """
    word_code_lengths, paths = coder.code.paths(block.word_ranks)
    context_odds, context_offsets = unpack_log_odds(
        packed_odds,
        block.contexts(coder.unknown),
        np.tile(block.codes, 2),
        np.tile(word_code_lengths.astype(np.uint8)[block.codes], 2),
        num_buckets,
        paths,
    )
    unigram_odds = coder.code.odds_of(block.word_ranks)
    unigram_offsets = arrays.sizes_to_offsets(word_code_lengths)
    prev_word_ids = block.before(block.codes, len(block.word_ranks))
    weights = np.tile(INITIAL_WEIGHTS, (NUM_GATES, 1))
    total_bits = np.zeros(len(block.sizes))

    def fill_mixer_inputs(
        token_indices: np.ndarray,
        passage_sizes: np.ndarray,
        inputs: np.ndarray,
        gates: np.ndarray,
    ) -> None:
        """Populate `inputs` and `gates` in place for a chunk of passages."""
        word_ids = block.codes.take(token_indices)
        code_lengths = word_code_lengths.take(word_ids)
        codes = paths.take(word_ids)
        inputs[0] = arrays.gather_short_spans(
            unigram_odds, unigram_offsets.take(word_ids), code_lengths
        )
        for row, ngram_offsets in zip(inputs[1:3], context_offsets.reshape(2, -1)):
            row[:] = arrays.gather_short_spans(
                context_odds, ngram_offsets.take(token_indices), code_lengths
            )
        for row, context_ids in zip(
            inputs[3:],
            (np.zeros_like(token_indices), prev_word_ids.take(token_indices)),
        ):
            zero_counts, one_counts = running_bit_counts(
                context_ids, codes, passage_sizes, code_lengths
            )
            log_odds(zero_counts, one_counts, TEXT_SMOOTHING, out=row)
        gates[:], code_starts = 2, arrays.sizes_to_offsets(code_lengths)[:-1]
        for depth in range(LEADING_BITS):
            gates[depth:][code_starts.compress(code_lengths > depth)] = 0
        gates += zero_counts + one_counts > 0

    def compute_passage_bits(
        token_indices: np.ndarray, passage_sizes: np.ndarray
    ) -> np.ndarray:
        word_ids = block.codes.take(token_indices)
        token_offsets = arrays.sizes_to_offsets(passage_sizes)
        code_lengths = word_code_lengths.take(word_ids)
        bit_offsets = arrays.sizes_to_offsets(code_lengths)[token_offsets]
        gates = np.zeros(bit_offsets[-1] + STEP_BITS, np.uint8)
        inputs = np.empty((len(INITIAL_WEIGHTS), len(gates)), np.float32)
        inputs[:, bit_offsets[-1] :] = 0
        for chunk in arrays.slice_by_size(passage_sizes, TOKENS_PER_CHUNK):
            token_slice, bit_slice = (
                slice(offsets[chunk.start], offsets[chunk.stop])
                for offsets in (token_offsets, bit_offsets)
            )
            fill_mixer_inputs(
                token_indices[token_slice],
                passage_sizes[chunk],
                inputs[:, bit_slice],
                gates[bit_slice],
            )
        bits = codes_to_bits(code_lengths, paths.take(word_ids))
        return compute_code_lengths(inputs, gates, bits, np.diff(bit_offsets), weights)

    for text_indices, passage_sizes, token_indices in block.passages():
        np.add.at(
            total_bits, text_indices, compute_passage_bits(token_indices, passage_sizes)
        )
    return total_bits
