"""Topic classifier that maps a question to a data mart, trained on labelled questions."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.assistant.routing import filter_non_blank
from foliospark.learning.training import repartition_and_sort, is_held_out
from foliospark.operators.sizing import ensure_parallelism

NUM_HASHED_FEATURES = 2**13
MAX_TOPICS = 1_000


def predict_topics(questions: DataFrame) -> DataFrame:
    """Return a `predicted_topic` per non-blank question, using logistic regression on its text."""
    normalised = ensure_parallelism(filter_non_blank(questions), "question_id").select(
        "question_id",
        "topic",
        is_held_out("question_id").alias("held_out"),
        F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{M}]+", " ")).alias(
            "words"
        ),
    )
    train_df = normalised.filter(F.col("topic").isNotNull() & ~F.col("held_out"))
    topic_counts = dict(train_df.groupBy("topic").count().take(MAX_TOPICS + 1))
    if len(topic_counts) > MAX_TOPICS:
        raise ValueError(f"the questions have more than {MAX_TOPICS} different topics")
    topics = sorted(topic_counts)
    if len(topics) < 2:
        only_topic = F.lit(topics[0] if topics else None).cast("string")
        return normalised.drop("words").withColumn("predicted_topic", only_topic)

    def with_features(df: DataFrame) -> DataFrame:
        hasher = HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=NUM_HASHED_FEATURES,
            binary=True,
        )
        return hasher.transform(df.withColumn("terms", _extract_terms("words")))

    # Questions repeat, so deduplicate the training examples and weight them by frequency.
    label = (
        (F.array_position(F.lit(topics), F.col("topic")) - 1)
        .cast("double")
        .alias("label")
    )
    weighted_df = repartition_and_sort(
        train_df.groupBy("words", label).count(), "words", "label"
    )
    # Without standardisation, regularisation shrinks rare terms such as names and typos the most.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=2 / sum(topic_counts.values()),
        standardization=False,
        maxIter=20,
        tol=1e-4,
    )
    predicted_topic = F.get(F.lit(topics), F.col("prediction").cast("int"))
    return (
        estimator.fit(with_features(weighted_df))
        .transform(with_features(normalised))
        .select(
            "question_id", "topic", "held_out", predicted_topic.alias("predicted_topic")
        )
    )


def _extract_terms(text_col: str) -> Column:
    """Extract unigrams, bigrams and four-letter word prefixes. The prefixes tolerate most typos."""
    patterns = (r"(\S+)", r"(?<!\S)(?=(\S+ \S+))", r"(?<!\S)(\S{4})")
    return F.concat(
        *[F.regexp_extract_all(text_col, F.lit(pattern)) for pattern in patterns]
    )
