"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

Texts are processed in blocks and pre-tokenized into distinct words. Spark applies the ranked merges
to each word's bytes, with the ranks embedded as a literal in the query plan. Words common to many
blocks are encoded once per corpus, and the rest once per block. Each text's token ids are then
assembled from those of its words within the same partition, so no text is shuffled.
"""

import base64
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.frames import select_id_and_text
from foliospark.llm.pretokens import Ranks, split
from foliospark.sources.scratch import materialize

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

BLOCK_BYTES = 8 * 2**20
MAX_SHARED_WORD_BYTES = 32
WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})

# Each part of a word is bit-packed into one integer. From high to low bits: the rank of merging it
# with the next part, its offset in the word, and its token id. The minimum thus merges next.
ID_BITS = 22
NO_ID = 2**ID_BITS - 1
RANK_SHIFT = 40

# Every word is wrapped in two sentinels that never merge. Their offsets exceed any real offset.
END_SENTINEL = 2 ** (RANK_SHIFT + ID_BITS) - 1
START_SENTINEL = END_SENTINEL - 2**ID_BITS

# Spark map lookups are linear scans, so the ranks are hashed into buckets of about this size.
TOKENS_PER_MAP = 3

# Spark's default limit on the number of expression arguments shown in a plan string.
MAX_PLAN_STRING_FIELDS = 25


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load ranks from a .tiktoken file, defaulting to the multilingual one in TOKENIZER_DIR."""
    rank_file = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
    )
    lines = [
        line.split() for line in rank_file.read_bytes().splitlines() if line.strip()
    ]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: Ranks, shared_words: int = 2**19) -> DataFrame:
    """Return `doc_id` and `token_ids` for each input row, matching tiktoken's `encode_ordinary`.

    The token ids of up to `shared_words` common words are precomputed and broadcast. This avoids
    repeated work and does not affect the result.

    Null or empty texts produce no tokens, and texts and words are never truncated. On rank ties,
    the leftmost pair merges first. Null and duplicate `doc_id` values are passed through, other
    columns are ignored, and empty input gives empty output.
    """
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= NO_ID
    ):
        raise ValueError(
            f"the ranks must cover every single byte and stay below {NO_ID}"
        )
    texts = select_id_and_text(docs)
    sc = docs.sparkSession.sparkContext
    broadcast_ranks = sc.broadcast(dict(ranks))
    rank_maps = _build_rank_maps(ranks)

    merged_ids = _let(
        rank_maps, lambda maps: _apply_merges(F.col("bytes"), maps)
    ).alias("ids")
    common_words = _find_common_words(texts, broadcast_ranks, shared_words).select(
        "word", merged_ids
    )
    packed_words = materialize(common_words).mapInArrow(_pack_word_ids, "parcel binary")
    word_cache = [row.parcel for row in packed_words.collect()]

    blocks = texts.mapInArrow(
        partial(_build_blocks, ranks=broadcast_ranks, known=sc.broadcast(word_cache)),
        """doc_ids array<long>, spellings array<array<int>>,
           known_words array<array<int>>, new_words array<array<int>>""",
    )

    def encode_words(maps: Column) -> Column:
        return F.concat(
            "known_words",
            F.transform("new_words", lambda word: _apply_merges(word, maps)),
        )

    def assemble_docs(word_token_ids: Column) -> Column:
        def assemble_doc(doc_id: Column, word_indices: Column) -> Column:
            token_ids = F.flatten(
                F.transform(word_indices, lambda idx: word_token_ids[idx])
            )
            return F.struct(doc_id.alias("doc_id"), token_ids.alias("token_ids"))

        return F.zip_with("doc_ids", "spellings", assemble_doc)

    return blocks.select(F.inline(_let(_let(rank_maps, encode_words), assemble_docs)))


def decode(token_ids: Column | str, ranks: Ranks) -> Column:
    """Decode token ids to bytes. A null array gives null; null and unknown ids are skipped."""
    tokens = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = base64.b64encode(token).decode()
    vocab = _hide_from_plan_string(
        F.from_json(F.lit(json.dumps(tokens)), "array<binary>")
    )
    token_bytes = _let(
        vocab, lambda by_id: F.transform(token_ids, lambda rank: F.get(by_id, rank))
    )
    # array_join only accepts strings. The casts preserve the bytes even if they are invalid UTF-8.
    return F.array_join(token_bytes.cast("array<string>"), "").cast("binary")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it in `body`, using an aggregate over an empty array."""
    return F.aggregate(F.array().cast("array<int>"), value, lambda acc, _: acc, body)


def _hide_from_plan_string(literal: Column) -> Column:
    """Place a large literal after enough filler fields that plan strings omit it.

    Spark logs and retains several string forms of every plan, and each would otherwise contain the
    whole vocabulary.
    """

    def build_padded_struct(filler: Column) -> Column:
        fillers = [filler.alias(f"filler_{i}") for i in range(MAX_PLAN_STRING_FIELDS)]
        return F.struct(*fillers, literal.alias("value"))

    return _let(F.lit(0), build_padded_struct)["value"]


def _build_rank_maps(ranks: Ranks) -> Column:
    """Build hash-bucketed maps from each reachable, mergeable token id pair to its merge rank."""
    num_buckets = len(ranks) // TOKENS_PER_MAP | 1
    buckets = [""] * num_buckets
    for token, rank in ranks.items():
        if len(parts := _split_at_last_merge(token, ranks)) == 2:
            pair_key = ranks[parts[0]] << ID_BITS | ranks[parts[1]]
            buckets[pair_key % num_buckets] += f',"{pair_key}":{rank}'
    buckets_json = ",".join(f"{{{entries[1:]}}}" for entries in buckets)
    parsed = F.from_json(F.lit(f"[{buckets_json}]"), "array<map<string, long>>")
    return _hide_from_plan_string(parsed.cast("array<map<long, long>>"))


def _split_at_last_merge(token: bytes, ranks: Ranks) -> list[bytes]:
    """Merge a token's bytes until two parts remain or no adjacent pair has a rank.

    These bytes merge in the same order within any word, unless one merges with a byte outside the
    token. No other pair can therefore produce the token, so its other splits need no map entry.
    """
    parts = [bytes([byte]) for byte in token]
    while len(parts) > 2:
        pair_ranks = [ranks.get(left + right, NO_ID) for left, right in pairwise(parts)]
        min_idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[min_idx] == NO_ID:
            break
        parts[min_idx : min_idx + 2] = [parts[min_idx] + parts[min_idx + 1]]
    return parts


def _apply_merges(byte_ids: Column, rank_maps: Column) -> Column:
    """Encode a word's byte ids by merging the lowest-ranked pair until no merge applies."""
    no_id = F.lit(NO_ID).cast("long")

    def get_id(part: Column) -> Column:
        return part.bitwiseAND(no_id)

    def get_rank_bits(left: Column, right: Column) -> Column:
        pair_key = F.shiftleft(left, ID_BITS).bitwiseOR(right)
        rank = _let(
            pair_key, lambda key: rank_maps[(key % F.size(rank_maps)).cast("int")][key]
        )
        return F.shiftleft(F.coalesce(rank, no_id), RANK_SHIFT)

    def byte_to_part(byte_id: Column, idx: Column) -> Column:
        token_id = byte_id.cast("long")
        offset = F.shiftleft(idx.cast("long"), ID_BITS)
        return (
            get_rank_bits(token_id, F.get(byte_ids, idx + 1))
            .bitwiseOR(offset)
            .bitwiseOR(token_id)
        )

    def merge_pair(
        parts: Column, best: Column, next_idx: Column, prev: Column
    ) -> Column:
        """Merge `best` with the next part and recompute the ranks of the result and `prev`."""
        merged_id = F.shiftright(best, RANK_SHIFT)
        following = parts[next_idx + 1]
        offset = best.bitwiseAND(2**RANK_SHIFT - 2**ID_BITS)
        merged = (
            get_rank_bits(merged_id, get_id(following))
            .bitwiseOR(offset)
            .bitwiseOR(merged_id)
        )
        reranked = get_rank_bits(get_id(prev), merged_id).bitwiseOR(
            prev.bitwiseAND(2**RANK_SHIFT - 1)
        )
        return F.transform(
            F.array_remove(parts, parts[next_idx]),
            lambda part: F.when(part == best, merged)
            .when(part == prev, reranked)
            .otherwise(part),
        )

    def merge_step(parts: Column, _: Column) -> Column:
        def try_merge(best: Column) -> Column:
            next_idx = F.array_position(parts, best).cast("int")
            merged_parts = _let(
                next_idx,
                lambda i: _let(parts[i - 2], partial(merge_pair, parts, best, i)),
            )
            return F.when(best < NO_ID << RANK_SHIFT, merged_parts).otherwise(parts)

        return _let(F.array_min(parts), try_merge)

    def extract_ids(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 2, F.size(parts) - 2), lambda p: get_id(p).cast("int")
        )

    initial_parts = F.array_append(
        F.array_prepend(F.transform(byte_ids, byte_to_part), START_SENTINEL),
        END_SENTINEL,
    )
    return F.aggregate(byte_ids, initial_parts, merge_step, extract_ids)


def _find_common_words(texts: DataFrame, ranks: Broadcast, max_words: int) -> DataFrame:
    """Return `word` and `bytes` for up to `max_words` words in the most blocks (at least two)."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in arrays.slice_batches(batches, BLOCK_BYTES):
            yield pa.record_batch({"word": split(block["text"], ranks.value)[0]})

    def words_to_byte_ids(words: pa.Array) -> pa.Array:
        return _to_byte_ids(words, ranks.value)

    block_words = texts.select("text").mapInArrow(extract_words, "word binary")
    word_counts = (
        block_words.filter(F.length("word") <= MAX_SHARED_WORD_BYTES)
        .groupBy("word")
        .count()
    )
    candidates = materialize(
        word_counts.filter("count > 1").withColumnRenamed("count", "blocks")
    )
    histogram = (
        candidates.groupBy("blocks").count().orderBy(F.desc("blocks")).take(max_words)
    )
    running_totals = accumulate(count for _, count in histogram)
    eligible_freqs = [
        row.blocks
        for row, total in zip(histogram, running_totals)
        if total <= max_words
    ]
    return (
        candidates.filter(F.col("blocks") >= min(eligible_freqs, default=None))
        .repartition(texts.sparkSession.sparkContext.defaultParallelism)
        .select(
            "word", F.arrow_udf(words_to_byte_ids, "array<int>")("word").alias("bytes")
        )
    )


def _pack_word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise words and their ids as compressed Arrow IPC streams, unpacked only on executors."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        with pa.ipc.new_stream(sink, WORD_IDS_SCHEMA, options=options) as writer:
            writer.write_batch(batch.cast(WORD_IDS_SCHEMA))
        yield pa.record_batch({"parcel": [sink.getvalue().to_pybytes()]})


def _build_blocks(
    batches: Iterator[pa.RecordBatch], ranks: Broadcast, known: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block, with each text as indices into `known_words` + `new_words`."""
    # Words that are already a single token skip the merge step.
    vocab = {
        "word": list(ranks.value),
        "ids": [[rank] for rank in ranks.value.values()],
    }
    cached_tables = [pa.ipc.open_stream(blob).read_all() for blob in known.value]
    lookup_table = pa.concat_tables([pa.table(vocab, WORD_IDS_SCHEMA), *cached_tables])
    for block in arrays.slice_batches(batches, BLOCK_BYTES):
        words, word_indices = split(block["text"], ranks.value)
        matched = lookup_table.filter(pc.is_in(lookup_table["word"], value_set=words))
        match_idx = pc.index_in(words, value_set=matched["word"])
        known_first = np.argsort(
            match_idx.is_null().to_numpy(zero_copy_only=False), kind="stable"
        )
        remapped_indices = (
            np.argsort(known_first).astype(np.int32).take(word_indices.values)
        )
        columns = {
            "doc_ids": block["doc_id"],
            "spellings": pa.ListArray.from_arrays(
                word_indices.offsets, remapped_indices
            ),
            "known_words": matched["ids"].take(match_idx.drop_null()).combine_chunks(),
            "new_words": _to_byte_ids(words.filter(match_idx.is_null()), ranks.value),
        }
        yield pa.record_batch(
            {
                name: arrays.to_list_array(values, [len(values)])
                for name, values in columns.items()
            }
        )


def _to_byte_ids(words: pa.Array, ranks: Ranks) -> pa.ListArray:
    data, offsets = arrays.raw_bytes(words)
    byte_to_id = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
    return arrays.to_list_array(byte_to_id.take(data), np.diff(offsets))
