"""Build a filtered, deduplicated and balanced corpus of token ids from raw documents.

    spark-submit corpus_pipeline.py TABLES OUTPUT

TABLES contains `documents.parquet` and `labels.parquet`. Each stage reads the materialized output
of the previous one, so losing an executor only requires recomputing the current stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from foliospark.llm import bpe
from foliospark.llm.exact_dedup import drop_exact_duplicates
from foliospark.llm.frames import read_table
from foliospark.llm.jaccard_join import drop_near_duplicates
from foliospark.llm.mixing import select_balanced_sample
from foliospark.llm.quality import drop_low_quality_documents, fit_quality_model
from foliospark.llm.signatures import Similarity
from foliospark.session import build_session
from foliospark.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled data in `sf_dir`."""
    examples = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return drop_low_quality_documents(docs, fit_quality_model(examples, labels))


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens evenly across sources, upweighting rare languages and topics."""
    return select_balanced_sample(docs, token_share=0.5)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document into BPE `token_ids` and add the token count, `n_tokens`."""
    return bpe.encode(docs, bpe.load_ranks()).selectExpr(
        "*", "bigint(size(token_ids)) AS n_tokens"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("jaccard_join", keep_first_near_copies),
    ("source_mixing", balance_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="folder with the documents and their labels")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
