"""Queries that run each corpus operator on a full table in a folder, using standard settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliospark.llm import bpe
from foliospark.llm.exact_dedup import mark_exact_duplicates, single_spaced
from foliospark.llm.frames import (
    fold_id,
    select_id_and_text,
    read_table,
    repartition_if_small,
)
from foliospark.llm.jaccard_join import find_similar_groups
from foliospark.llm.lm_scoring import score_texts, train_language_model
from foliospark.llm.mixing import (
    BALANCED_TARGETS,
    sample_mixture,
    with_tokens_and_topic,
)
from foliospark.llm.quality import classify_quality, fit_quality_model
from foliospark.llm.signatures import Similarity
from foliospark.llm.suffix_dedup import remove_duplicate_substrings
from foliospark.llm.top_k import quantize, top_inner_products
from foliospark.llm.warc_reader import build_capture_index, read_warc
from foliospark.llm.warc_writer import write_warc
from foliospark.sources.scratch import create_scratch_folder


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents")
    is_held_out = fold_id(7).eqNullSafe(2)
    scores = score_texts(docs, train_language_model(docs, learn_from=~is_held_out))
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), *scores.drop("doc_id").columns
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index the recovered captures."""
    archive_uri = (create_scratch_folder(spark) / "archives").uri
    write_warc(read_table(spark, folder, "pages"), archive_uri)
    return build_capture_index(read_warc(spark, archive_uri))


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 other vectors for every 20th id, after quantizing to steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize("embedding", steps=64).alias("embedding")
    )
    return top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20, exclude_self=True
    )


def token_round_trip(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded bytes."""
    ranks = bpe.load_ranks(rank_file)
    encoded = bpe.encode(read_table(spark, folder, "documents"), ranks)
    token_ids_csv = F.expr("substring(bracketed, 2, length(bracketed) - 2)")
    return encoded.withColumn(
        "bracketed", F.to_json("token_ids").cast("binary")
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(token_ids_csv, 256).alias("ids_sha256"),
        F.sha2(bpe.decode("token_ids", ranks), 256).alias("decoded_sha256"),
    )


def balanced_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling probability and selection flag for a half-size mixture.

    The mixture is raked by source, language and topic.
    """
    docs = with_tokens_and_topic(
        repartition_if_small(read_table(spark, folder, "documents"))
    )
    return sample_mixture(docs, BALANCED_TARGETS).select(
        "doc_id", *BALANCED_TARGETS, "n_tokens", "probability", "selected"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, holding out one of five label folds from training."""
    docs = read_table(spark, folder, "documents")
    is_held_out = fold_id(5).eqNullSafe(0)
    model = fit_quality_model(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    scored = classify_quality(select_id_and_text(docs), model)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with 3-word shingle Jaccard similarity >= 90%."""
    docs = read_table(spark, folder, "documents")
    return find_similar_groups(docs, Similarity(shingle_words=3, percent=90))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept by exact deduplication on whitespace-normalized text."""
    marked = mark_exact_duplicates(
        select_id_and_text(read_table(spark, folder, "documents"))
    )
    digest = F.sha2(single_spaced("text"), 256)
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", digest.alias("text_sha256")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document statistics after removing every previously seen 100-byte substring."""
    return remove_duplicate_substrings(
        read_table(spark, folder, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
