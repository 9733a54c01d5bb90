"""Language model prompts for report commentary, with the data embedded as JSON."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions.exact import or_zero
from foliospark.functions.text import format_template, concat_ordered
from foliospark.marts.catalog import MARTS
from foliospark.operators.joins import lookup_join
from foliospark.operators.numbering import add_group_row_number
from foliospark.operators.ranking import ascending, ranking_order, top_n
from foliospark.reports.content import (
    KPI_CARD_FIELDS,
    ENTITY_KEYS,
    LINK_KEYS,
    RELATIONS,
    Relation,
    with_entity_key,
    get_entity_links,
    get_entity_rows,
    get_linked_rows,
)
from foliospark.retrieval.generation import LanguageModel, generate
from foliospark.sources.scratch import materialize
from foliospark.sources.tables import Tables, union_all

PROMPT_TEMPLATE = """Write the commentary for a {mart} report at a mutual-fund distributor.
Take every figure from the data between the markers; where it is silent, say so.
Reply with one JSON object and nothing else. Its fields are:
- executive_summary: the overall position, in two or three sentences
- portfolio_commentary: what the value and gain figures mean
- sip_commentary: recurring plans and scheme activity
- risk_commentary: concentration and diversification
- recommendations: a list of about three short actions

--- DATA ---
{data}
--- END DATA ---
"""
MERGE_INSTRUCTION = "The data are drafts of this commentary, each on a part of the records. Merge them.\n"

ROWS_PER_PART = 200
DRAFTS_PER_MERGE = 8

ENTITY_DATA_TEMPLATE = '{{"mart":"{mart}","entity":{row},"related":{{{lists}}}}}'
EXECUTIVE_DATA_TEMPLATE = '{{"mart":"{mart}","summary":{row},{lists}}}'


def build_report_prompts(
    resolved: DataFrame, marts: Tables, rows_per_part: int | None = None
) -> DataFrame:
    """Build prompts for each entity in the resolved requests, including all its related rows.

    If `rows_per_part` is set, an entity's rows are split across prompts, numbered by `part`, with
    at most that many rows per prompt across all relations. No rows are dropped and no task holds
    more than one part. Use this for schemes and advisors whose related rows exceed the model's
    context window. Otherwise, each entity has a single part.
    """
    entities = resolved.filter(F.col("status") == "ok").select(ENTITY_KEYS).distinct()
    links = materialize(get_entity_links(marts, only=entities))
    all_rows = union_all(_relation_to_json(marts, relation) for relation in RELATIONS)
    rows = lookup_join(
        all_rows,
        links.select(LINK_KEYS).distinct(),
        LINK_KEYS,
        row_id="row",
        how="inner",
    )

    if rows_per_part is None:
        rows = rows.withColumn("part", F.lit(1))
        links = links.withColumn("parts", F.lit(1))
    else:
        # All relations of an entity share the same link value.
        group_keys = ["mart", "link"]
        order = ascending("relation", "position", "row")
        part = F.ceil(F.col("part") / rows_per_part).cast("int")
        rows = add_group_row_number(rows, group_keys, order, "part").withColumn(
            "part", part
        )
        part_counts = rows.groupBy(group_keys).agg(F.max("part").alias("parts"))
        links = links.join(part_counts, group_keys, "left").fillna({"parts": 1})

    per_relation = rows.groupBy(*LINK_KEYS, "part").agg(
        F.count("*").alias("length"),
        concat_ordered("position", "row", ",").alias("rows"),
    )
    related_json = (
        links.withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
        .join(per_relation, [*LINK_KEYS, "part"], "left")
        .withColumn(
            "list",
            format_template(
                '"{relation}":[{rows}]', rows=F.coalesce("rows", F.lit(""))
            ),
        )
        .groupBy(F.struct(*ENTITY_KEYS).alias("entity"), "part")
        .agg(
            or_zero(F.sum("length")).alias("related_rows"),
            concat_ordered("relation", "list", ",").alias("lists"),
        )
    )
    entity_json = union_all(
        get_entity_rows(marts, mart, _row_to_json(marts[mart]))
        for mart in KPI_CARD_FIELDS
    )
    data = F.when(
        F.col("mart") == "executive", format_template(EXECUTIVE_DATA_TEMPLATE)
    ).otherwise(format_template(ENTITY_DATA_TEMPLATE))
    return (
        with_entity_key(entity_json)
        .join(related_json, "entity")
        .select(
            "entity.*",
            "part",
            "related_rows",
            format_template(PROMPT_TEMPLATE, data=data).alias("prompt"),
        )
    )


def generate_model_replies(
    resolved: DataFrame,
    marts: Tables,
    model: LanguageModel,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Return `question_id` and the model's `reply` for each resolved request.

    The model is called once per entity and part. For multi-part entities, it then merges the drafts
    in batches until one remains, so every row is covered and prompt size stays bounded.
    """
    prompts = with_entity_key(build_report_prompts(resolved, marts, rows_per_part))
    final_replies = []
    while True:
        drafts = generate(
            prompts.select("entity", "part", "prompt"), model, row_id="entity"
        )
        drafts = materialize(
            lookup_join(drafts, drafts.groupBy("entity").count(), "entity", "part")
        )
        final_replies.append(drafts.filter("count = 1"))
        if (unmerged := drafts.filter("count > 1")).isEmpty():
            break
        prompts = (
            unmerged.groupBy(
                "entity", F.ceil(F.col("part") / DRAFTS_PER_MERGE).alias("merge")
            )
            .agg(concat_ordered("part", "reply", "\n\n").alias("data"))
            .withColumn("part", F.col("merge"))
            .withColumn(
                "prompt",
                format_template(
                    PROMPT_TEMPLATE + MERGE_INSTRUCTION, mart=F.col("entity.mart")
                ),
            )
        )
    answered = lookup_join(
        with_entity_key(resolved),
        union_all(final_replies),
        "entity",
        "question_id",
        "inner",
    )
    return answered.select("question_id", "reply")


def _relation_to_json(marts: Tables, relation: Relation) -> DataFrame:
    """Serialize a relation's full rows to JSON: all linked rows, or the ranked firm-wide top N."""
    source = marts[relation.source]
    if relation.link:
        return get_linked_rows(
            marts, relation, F.lit(0).alias("position"), _row_to_json(source)
        )
    order = ranking_order(
        relation.value, relation.label, MARTS[relation.source].entity_id
    )
    top_n_marts = {relation.source: top_n(source, order, relation.shown)}
    return get_linked_rows(
        top_n_marts, relation, F.col("position"), _row_to_json(source)
    )


def _row_to_json(mart: DataFrame) -> Column:
    return F.to_json(F.struct(*mart.columns), {"ignoreNullFields": "false"}).alias(
        "row"
    )
