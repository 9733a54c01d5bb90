"""Exact Jaccard similarity self-join, returning similar pairs or their connected components.

Candidate pairs share prefix signatures (see `signatures`) and are verified against the full texts.
Near-duplicates would produce quadratically many candidates, so components are built in two passes.
The first compares each document with only one leader per signature, which already connects most of
each component. The second compares documents that share a signature but are not yet connected.
Any skipped pair therefore lies within a single component and cannot change the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.counters import count_slots
from foliospark.llm.frames import (
    select_id_and_text,
    unpack_row_with_columns,
    row_struct,
)
from foliospark.llm.signatures import Similarity, frequency_levels
from foliospark.operators.components import connected_components
from foliospark.operators.joins import lookup_join, salted_lookup_join
from foliospark.operators.sizing import get_input_bytes
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import from_rows

# Min and max log2 size of the frequency estimation table. Affects performance, not results.
COUNTER_BITS = (12, 24)

# Approximate number of documents per tile when comparing documents that share a signature.
TILE_TEXTS = 1_000


def find_similar_groups(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each input row.

    `component_id` is the smallest id in the document's connected component of the similarity graph.
    Texts are tokenized on ASCII whitespace with A-Z lowercased, and a text shorter than the shingle
    size becomes a single shingle. Texts are never truncated, and the similarity threshold is
    inclusive.

    Null or blank texts have no shingles and no edges. Rows with a null id have no edges and a null
    component, and rows with the same id share their edges. Other columns are ignored, and empty
    input produces empty output.
    """
    texts = select_id_and_text(docs)
    shingle_sets = materialize(_with_prefixes(texts, similarity))
    members, index = _build_inverted_index(shingle_sets)
    duplicate_pairs = members.filter("doc_id > first_id").selectExpr(
        "first_id AS a", "doc_id AS b"
    )
    leader_pairs = index.filter("own.doc_id <> leader.doc_id").withColumnRenamed(
        "leader", "other"
    )
    initial_pairs = duplicate_pairs.union(
        _filter_candidate_pairs(leader_pairs, similarity.percent)
    )
    components = connected_components(_verified(initial_pairs, texts, similarity))

    remaining_pairs = _filter_candidate_pairs(
        _pair_across_components(index, components), similarity.percent
    )
    edges = _verified(remaining_pairs, texts, similarity)
    edges = _map_ids_to_components(
        _map_ids_to_components(edges, "a", components, "b"), "b", components, "a"
    )
    rows = _map_ids_to_components(
        shingle_sets.selectExpr("doc_id", "size", "doc_id AS group"),
        "group",
        components,
        "doc_id",
    )
    rows = materialize(
        _map_ids_to_components(rows, "group", connected_components(edges), "doc_id")
    )
    component_ids = rows.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return lookup_join(rows, component_ids, "group", row_id="doc_id").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), "component_id"
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and a document-to-set mapping.

    Each set is identified by its smallest document id, `first_id`. Pairs use these ids with
    `a` < `b`, and the mapping gives the `first_id` of each `doc_id`. Rows with a null id or no
    words are excluded from both. A large group of near-duplicates produces quadratically many
    pairs, which `find_similar_groups` avoids computing.
    """
    texts = select_id_and_text(docs)
    members, index = _build_inverted_index(
        materialize(_with_prefixes(texts, similarity))
    )
    empty_components = from_rows(docs.sparkSession, [], "node long, component long")
    pairs = _filter_candidate_pairs(
        _pair_across_components(index, empty_components), similarity.percent
    )
    return _verified(pairs, texts, similarity).distinct(), members.distinct()


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows with the smallest id in each `find_similar_groups` component, or with a null id."""
    duplicates = find_similar_groups(docs, similarity).filter("doc_id > component_id")
    duplicate_ids = materialize(duplicates.select("doc_id", "component_id").distinct())
    flagged = lookup_join(
        docs.select(row_struct(), "doc_id"), duplicate_ids, "doc_id", row_id=None
    )
    return unpack_row_with_columns(flagged.filter("component_id IS NULL"))


def _with_prefixes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    bits = int(np.clip(get_input_bytes(texts).bit_length(), *COUNTER_BITS))

    def hash_to_slots(chunk: pa.Array) -> list[np.ndarray]:
        return [
            np.concatenate(similarity.hashed_sets(chunk)).view(np.int64) & (2**bits - 1)
        ]

    levels = count_slots(texts, hash_to_slots, bits, frequency_levels)
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(levels)
    return texts.mapInArrow(
        partial(
            _compute_prefixes, similarity=similarity, shared_levels=broadcast_levels
        ),
        """doc_id long, size int, digest binary, matches int,
           prefix array<struct<signature: long, covered: int>>""",
    )


def _compute_prefixes(
    batches: Iterator[pa.RecordBatch], similarity: Similarity, shared_levels: Broadcast
) -> Iterator[pa.RecordBatch]:
    levels = shared_levels.value
    for batch in arrays.slice_batches(batches):
        shingle_sets = similarity.hashed_sets(batch["text"])
        signatures, covered, required_matches = zip(
            *[
                similarity.prefix(s, levels[s.view(np.int64) & (len(levels) - 1)])
                for s in shingle_sets
            ]
        )
        entries = pa.StructArray.from_arrays(
            [
                np.concatenate(signatures).view(np.int64),
                np.concatenate(covered).astype(np.int32),
            ],
            ["signature", "covered"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "size": pa.array(map(len, shingle_sets), pa.int32()),
                "digest": [
                    xxhash.xxh3_128_digest(tokens.tobytes()) for tokens in shingle_sets
                ],
                "matches": pa.array(required_matches, pa.int32()),
                "prefix": arrays.to_list_array(
                    entries, [len(prefix) for prefix in signatures]
                ),
            }
        )


def _build_inverted_index(shingle_sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `doc_id` to `first_id` mapping and an inverted index of the deduplicated sets."""
    valid_sets = shingle_sets.filter("doc_id IS NOT NULL AND size > 0")
    id_bounds = [F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")]
    duplicates = (
        valid_sets.groupBy("digest")
        .agg(*id_bounds)
        .filter("first_id < last_id")
        .drop("last_id")
    )
    members = lookup_join(
        valid_sets, materialize(duplicates), "digest", row_id="doc_id"
    )
    members = members.withColumn("first_id", F.coalesce("first_id", "doc_id"))
    postings = _build_shared_postings(members.filter("doc_id = first_id"))
    return members.select("doc_id", "first_id"), _with_leaders(postings)


def _build_shared_postings(shingle_sets: DataFrame) -> DataFrame:
    """Return one posting per document and signature, dropping rare tokens unique to one document.

    Only rare tokens are partitioned by signature alone for counting, since a token combination
    can occur in arbitrarily many documents.
    """
    postings = shingle_sets.select("doc_id", "size", "matches", F.inline("prefix"))
    is_rare = F.col("signature") % 2 == 0
    doc_count = F.count("*").over(
        Window.partitionBy("signature", F.when(~is_rare, F.col("doc_id")))
    )
    return materialize(
        postings.withColumn("texts", doc_count)
        .filter(~is_rare | (F.col("texts") > 1))
        .select(
            "signature", F.struct("doc_id", "size", "matches", "covered").alias("own")
        )
    )


def _with_leaders(postings: DataFrame) -> DataFrame:
    """Add each signature's representative document (`leader`) and document count (`texts`).

    For a token combination, the leader is the document with the fewest rarer tokens, as it is most
    likely the original. A shared passage produces many signatures with identical posting lists.
    These are merged into one, with their count as `weight` and their earliest prefix position, so
    that those documents are paired only once.
    """
    rarer_token_count = F.when(F.col("signature") % 2 == 0, 0).otherwise(
        F.col("own.covered")
    )
    leaders = postings.groupBy("signature").agg(
        F.min(F.struct(rarer_token_count.alias("oddity"), "own"))["own"].alias(
            "leader"
        ),
        F.count("*").alias("texts"),
        F.bit_xor(F.xxhash64("own.doc_id")).alias("members"),
    )
    # The leaders table has many narrow rows, which take several times their stored size if broadcast.
    shared_signatures = materialize(leaders.filter("texts > 1"))
    joined = salted_lookup_join(
        postings, shared_signatures, "signature", row_id="own", how="inner"
    )
    posting_list_hash = F.xxhash64("members", "texts", "leader.doc_id")
    sides = ("own", "leader")
    doc_cols = [F.col(side).dropFields("covered").alias(side) for side in sides]
    min_positions = [F.min(f"{side}.covered").alias(f"{side}_at") for side in sides]
    posting_cols = [
        F.col(side).withField("covered", F.col(f"{side}_at")).alias(side)
        for side in sides
    ]
    return materialize(
        joined.groupBy(posting_list_hash.alias("signature"), "texts", *doc_cols)
        .agg(*min_positions, F.count("*").alias("weight"))
        .select("signature", "texts", "weight", *posting_cols)
    )


def _pair_across_components(index: DataFrame, parts: DataFrame) -> DataFrame:
    """Pair documents that share a signature but belong to different components in `parts`.

    The `own` side of each pair is always outside the leader's component.
    """
    rows = index.selectExpr("*", "own.doc_id AS part", "leader.doc_id AS main")
    rows = _map_ids_to_components(
        _map_ids_to_components(rows, "part", parts, "signature"), "main", parts, "own"
    )
    num_tiles = F.ceil(F.col("texts") / TILE_TEXTS)
    tile_ids = F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("tile")
    replicated_postings = rows.filter("part <> main").select(
        "signature", "own", "weight", "part", tile_ids
    )
    tiled_postings = rows.select(
        "signature",
        F.col("own").alias("other"),
        F.nullif("part", "main").alias("other_part"),
        F.pmod(F.xxhash64("own.doc_id"), num_tiles).alias("tile"),
    )
    posting_pairs = replicated_postings.join(tiled_postings, ["signature", "tile"])
    return posting_pairs.filter("other_part IS NULL OR other_part < part")


def _filter_candidate_pairs(posting_pairs: DataFrame, percent: int) -> DataFrame:
    """Return pairs (`a`, `b`) whose `own` and `other` postings pass positional and count filters.

    Tokens covered before one of the first shared signatures are absent from the other set, except
    for earlier matches. This bounds the overlap, and therefore the difference in set size.
    """
    sides = [F.col("own"), F.col("other")]
    required_matches = F.least(*[side["matches"] for side in sides])
    missing_counts = [
        F.greatest(side["covered"] - required_matches + 1, F.lit(0)) for side in sides
    ]
    sizes = [side["size"].cast("long") for side in sides]
    max_overlap = F.least(
        *[size - missing for size, missing in zip(sizes, missing_counts)]
    )
    ids = [side["doc_id"] for side in sides]
    return (
        posting_pairs.filter(
            max_overlap * (100 + percent) >= (sizes[0] + sizes[1]) * percent
        )
        .groupBy(F.least(*ids).alias("a"), F.greatest(*ids).alias("b"))
        .agg((F.sum("weight") >= F.min(required_matches)).alias("enough"))
        .filter("enough")
        .drop("enough")
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return pairs that meet the similarity threshold, shuffle-joining only the texts they need."""
    pairs = materialize(pairs)
    if pairs.isEmpty():
        return pairs
    ids = materialize(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    candidate_texts = materialize(
        lookup_join(texts, ids, "doc_id", row_id=None, how="inner")
    )
    with_texts = pairs
    for join_key, other_key in ("ab", "ba"):
        lookup = candidate_texts.selectExpr(
            f"doc_id AS {join_key}", f"binary(text) AS text_{join_key}"
        )
        with_texts = salted_lookup_join(
            with_texts, lookup, join_key, row_id=other_key, how="inner"
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(batch["text_a"], batch["text_b"])
            is_similar = [
                similarity.holds(left.as_py(), right.as_py())
                for left, right in text_pairs
            ]
            yield batch.select(["a", "b"]).filter(pa.array(is_similar, pa.bool_()))

    return materialize(with_texts.mapInArrow(filter_similar_pairs, "a long, b long"))


def _map_ids_to_components(
    rows: DataFrame, column: str, components: DataFrame, row_id: str
) -> DataFrame:
    """Replace each id in `column` with its component id, leaving unmatched ids unchanged."""
    lookup = components.withColumnRenamed("node", column)
    joined = lookup_join(rows, lookup, column, row_id)
    return joined.withColumn(column, F.coalesce("component", column)).drop("component")
