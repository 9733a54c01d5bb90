"""Parse report commentary from language model replies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.functions.text import format_template, strip_whitespace

COMMENTARY_FIELDS = (
    "executive_summary",
    "portfolio_commentary",
    "sip_commentary",
    "risk_commentary",
)

# A non-JSON reply is truncated to this many characters and used as the summary.
FALLBACK_LENGTH = 400

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_narratives(questions: DataFrame) -> DataFrame:
    """Parse each `reply` into commentary and recommendations, flagging if it was valid JSON."""
    reply = strip_whitespace("reply")
    unfenced = strip_whitespace(
        F.regexp_replace(F.btrim(reply, F.lit("`")), r"\Ajson", "")
    )
    body = F.when(reply.startswith("```"), unfenced).otherwise(reply)

    # Spark's parser ignores anything after the first JSON value. To detect trailing text, wrap the
    # body in an array with its hash as a sentinel, which must parse as the second element.
    sentinel = F.sha2("body", 256)
    wrapped = F.from_json(
        format_template('[{body},"{seal}"]', seal=sentinel),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    is_single_object = F.col("body").startswith("{") & F.get(wrapped, 1).eqNullSafe(
        sentinel
    )
    fields = F.col("fields")
    recommendations = F.from_json(fields["recommendations"], "array<string>")

    def build_field(
        name: str, value: Column, default: Column, unparsed: Column | None = None
    ) -> Column:
        decoded = F.coalesce(value, default)
        fallback = default if unparsed is None else unparsed
        return F.when(F.col("parsed"), decoded).otherwise(fallback).alias(name)

    summary, *other_fields = COMMENTARY_FIELDS
    return (
        questions.dropna(subset=["reply"])
        .withColumn("body", body)
        .withColumn("fields", F.from_json("body", "map<string, string>"))
        .withColumn("parsed", is_single_object)
        .select(
            "question_id",
            "parsed",
            build_field(
                summary,
                fields[summary],
                F.lit(""),
                F.substring("reply", 1, FALLBACK_LENGTH),
            ),
            *[build_field(name, fields[name], F.lit("")) for name in other_fields],
            build_field("recommendations", recommendations, F.array()),
        )
    )
