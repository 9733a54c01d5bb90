"""Test the built-in queries and the corpus pipeline on the smallest dataset."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foliospark.definitions import standalone_sql
from foliospark.llm import bpe, queries
from foliospark.llm.frames import read_table
from foliospark.sources.scratch import materialize
from tests.expected import assert_only_equi_joins, assert_same_rows
from tests.llm.corpus import EDGE_CASE_ROWS, table, with_conflicting_columns


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize("query", [queries.exact_copies, queries.best_inner_products])
def test_query_matches_reference_sql(spark, tables, query):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
    result = query(spark, tables)
    assert_only_equi_joins(result)
    assert_same_rows(
        result, connection.sql(standalone_sql(query.__name__)).to_arrow_table()
    )


def test_language_model_outperforms_unigrams_on_held_out_documents(spark, tables):
    scores = queries.language_model_scores(spark, tables).filter("held_out").collect()
    assert sum(row.score > row.base_score for row in scores) > 0.9 * len(scores)


def test_quality_model_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels = read_table(spark, data_dir, "labels")
    predictions = queries.quality_scores(spark, data_dir).join(labels, "doc_id")
    recall_by_class = (
        predictions.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
    )
    assert [recall > 0.9 for _, recall in recall_by_class.collect()] == [True, True]


def test_decoded_tokens_match_source_text_digest(spark, tables):
    texts = read_table(spark, tables, "documents").select("doc_id", "text").collect()
    actual = (
        queries.token_round_trip(spark, tables)
        .select("doc_id", "decoded_sha256")
        .collect()
    )
    assert dict(actual) == {
        i: hashlib.sha256(text.encode()).hexdigest() for i, text in texts
    }


def test_each_stage_takes_effect_and_handles_edge_case_rows(spark, tables):
    source_df = read_table(spark, tables, "documents")
    high_quality_df = source_df.join(
        read_table(spark, tables, "labels").filter("quality = 1"), "doc_id", "semi"
    )
    text = high_quality_df.filter("n_chars > 2000").orderBy("doc_id").first().text
    # Synthetic rows: spam, a duplicate that differs only in whitespace, and a near-duplicate.
    injected_rows = enumerate(
        ["BUY!! NOW!! " * 100_000, text.replace(" ", "\t"), text + " So."], 7001
    )
    injected_df = table(
        spark, [*injected_rows, *EDGE_CASE_ROWS], "doc_id long, text string"
    )
    docs = source_df.unionByName(injected_df, allowMissingColumns=True)
    docs = with_conflicting_columns(
        docs, "row score kept component_id selected token_ids"
    )

    outputs, stage_ids = [docs], []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], tables)))
        stage_ids.append({row.doc_id for row in outputs[-1].select("doc_id").collect()})
    assert [output.dtypes for output in outputs[:-1]] == [docs.dtypes] * 5
    assert [sorted(doc_ids & {7001, 7002, 7003}) for doc_ids in stage_ids[:3]] == [
        [7002, 7003],
        [7003],
        [],
    ]
    assert (
        stage_ids[0] > stage_ids[1] > stage_ids[2] > stage_ids[3] == stage_ids[4]
        and len(stage_ids[2]) > 140
    )
    decoded = outputs[5].select(
        "doc_id", bpe.decode("token_ids", bpe.load_ranks()).alias("bytes")
    )
    texts = outputs[4].selectExpr("doc_id", "binary(coalesce(text, '')) AS bytes")
    assert set(decoded.collect()) == set(texts.collect())


def test_pipeline_handles_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, tables, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert (result.columns, result.count()) == (["doc_id", "token_ids", "n_tokens"], 0)
