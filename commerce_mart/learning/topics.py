"""Topics discovered in the reviews themselves, as clusters of their clauses.

A review strings together remarks on several things, so each clause gets a topic of its own. Words
start as random vectors. A few times over, each clause takes the direction of its words and each
word that of its clauses, which draws together words that keep the same company even if they never
meet (power iteration clustering; Lin and Cohen, 2010). K-means then clusters the clauses.

Every word counts, however rare. Nothing is collected but the centres of the clusters.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StopWordsRemover
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.sentiment import MAX_TOPICS, TOPIC_SEPARATOR
from commerce_mart.functions.text import plain_words
from commerce_mart.mart.reviews import MESSAGE_COL, mask_ineligible_messages
from commerce_mart.operators.joins import skew_join
from commerce_mart.workspace import spool

MIN_WORD_LENGTH = 3
DIMENSIONS = 32
SMOOTHING_STEPS = 3
WORDS_PER_LABEL = 8


def discover_topics(reviews: DataFrame, topic_count: int) -> DataFrame:
    """Every review with up to three of `topic_count` topics, strongest first, as ai_topics.

    A topic is named by its most frequent clause, as in 'a embalagem chegou rasgada'. As in the
    review fact, ai_topics is null without an eligible message and empty if no topic fits.
    """
    if topic_count < 2:
        raise ValueError("there must be at least two topics")
    messages = mask_ineligible_messages(reviews).withColumn(
        "message_id", F.sha2(MESSAGE_COL, 256)
    )
    uses = spool(_extract_clauses(messages))
    if uses.isEmpty():
        return mask_ineligible_messages(reviews).withColumn(
            "ai_topics", F.when(F.isnotnull(MESSAGE_COL), "")
        )

    clauses = spool(
        uses.groupBy("clause_id", "label", "words").agg(F.count("*").alias("uses"))
    )
    topics = spool(clauses.join(_cluster_clauses(clauses, topic_count), "clause_id"))
    # One row per topic.
    labels = topics.groupBy("topic").agg(
        F.max(F.struct("uses", "label"))["label"].alias("label")
    )
    strongest = F.sort_array(F.collect_list(F.struct(-F.col("weight"), "label")))[
        "label"
    ]
    tags = (
        skew_join(uses.drop("label"), topics.select("clause_id", "topic"), "clause_id")
        .groupBy("message_id", "topic")
        .agg(F.sum(F.size("words")).alias("weight"))
        .join(F.broadcast(labels), "topic")
        .groupBy("message_id")
        .agg(
            F.array_join(F.slice(strongest, 1, MAX_TOPICS), TOPIC_SEPARATOR).alias(
                "tags"
            )
        )
    )
    shown = F.when(F.isnotnull(MESSAGE_COL), F.coalesce("tags", F.lit("")))
    tagged = skew_join(messages, tags, "message_id", "left").withColumn(
        "ai_topics", shown
    )
    return tagged.drop("message_id", "tags")


def _extract_clauses(messages: DataFrame) -> DataFrame:
    """Each clause of each message, with its different words that are no short or stop words."""
    stop_words = plain_words(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("portuguese")))
    )
    clause = F.explode(F.split(MESSAGE_COL, r"[.,!?;\n]+")).alias("clause")
    spoken = messages.select("message_id", clause).withColumn(
        "all", plain_words(F.col("clause"))
    )
    long_words = F.filter("all", lambda word: F.length(word) >= MIN_WORD_LENGTH)
    return spoken.select(
        "message_id",
        F.md5(F.array_join("all", " ")).alias("clause_id"),
        F.array_join(F.slice("all", 1, WORDS_PER_LABEL), " ").alias("label"),
        F.array_except(long_words, stop_words).alias("words"),
    ).filter(F.size("words") > 0)


def _cluster_clauses(clauses: DataFrame, topic_count: int) -> DataFrame:
    """Each clause_id's topic. A clause weighs the root of its uses, which damps stock phrases."""
    weighted = clauses.select("clause_id", F.sqrt("uses").alias("weight"), "words")
    members = weighted.select("clause_id", "weight", F.explode("words").alias("word"))
    noise = F.array(
        *(F.hash("word", F.lit(axis)) / 2.0**31 for axis in range(DIMENSIONS))
    )
    vectors = _compute_unit_centroids(members.withColumn("vector", noise), "clause_id")
    for _ in range(SMOOTHING_STEPS):
        words = _compute_unit_centroids(
            skew_join(members, vectors, "clause_id"), "word"
        )
        vectors = _compute_unit_centroids(
            skew_join(members, words, "word"), "clause_id"
        )
    points = spool(vectors.join(weighted.drop("words"), "clause_id"))

    kmeans = KMeans(k=topic_count, weightCol="weight", initSteps=4, seed=0)
    fitted = kmeans.fit(points.withColumn("features", array_to_vector("vector")))
    centres = np.array(fitted.clusterCenters())

    @F.arrow_udf("bigint")
    def nearest(lists: pa.Array) -> pa.Array:
        rows = lists.flatten().to_numpy().reshape(-1, DIMENSIONS)
        return pa.array(
            np.argmax(rows @ centres.T - (centres**2).sum(axis=1) / 2, axis=1)
        )

    return points.select("clause_id", nearest("vector").alias("topic"))


def _compute_unit_centroids(rows: DataFrame, key: str) -> DataFrame:
    """Each key's weighted sum of vectors, scaled to length 1."""
    sums = (
        F.sum(F.col("weight") * F.col("vector")[axis]) for axis in range(DIMENSIONS)
    )
    squares = F.aggregate(
        "sums", F.lit(1e-300), lambda total, value: total + value * value
    )

    def scaled(value: Column) -> Column:
        return value / F.col("length")

    summed = rows.groupBy(key).agg(F.array(*sums).alias("sums"))
    # A generator, unlike a plain column, is not inlined and computed again for every axis.
    measured = summed.withColumn("length", F.explode(F.array(F.sqrt(squares))))
    return measured.select(key, F.transform("sums", scaled).alias("vector"))
