"""Sentiment classification of review messages, using earlier star ratings as training labels."""

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commerce_mart.functions.sentiment import is_eligible
from commerce_mart.functions.text import plain_words
from commerce_mart.functions.times import calendar_date
from commerce_mart.mart.reviews import MESSAGE_COL, sentiment_from_stars

NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.01


def predict_sentiment(reviews: DataFrame, training_end: date) -> DataFrame:
    """Predict the positive probability and label of each eligible message from `training_end` on.

    Naive Bayes is trained in a single pass on the earlier reviews with one, two, four or five
    stars. If either class has no training examples, the probability defaults to 0.5.
    """
    eligible = reviews.filter(is_eligible(F.col(MESSAGE_COL)))
    in_training_period = calendar_date("review_creation_date") < training_end
    examples = eligible.filter(
        in_training_period & (sentiment_from_stars() != "neutral")
    ).select(
        MESSAGE_COL,
        (sentiment_from_stars() == "positive").cast("double").alias("label"),
    )
    holdout = eligible.filter(~in_training_period)
    probability = F.lit(0.5)
    if not any(examples.filter(F.col("label") == label).isEmpty() for label in (0, 1)):
        model = NaiveBayes(smoothing=SMOOTHING).fit(_with_features(examples))
        holdout = model.transform(_with_features(holdout))
        probability = vector_to_array("probability")[1]
    return holdout.withColumn("positive_probability", probability).select(
        "review_id",
        "order_id",
        "review_score",
        "positive_probability",
        F.when(F.col("positive_probability") >= 0.5, "positive")
        .otherwise("negative")
        .alias("ai_sentiment"),
    )


def _with_features(reviews: DataFrame) -> DataFrame:
    """Add unigram and bigram features; bigrams distinguish 'sem defeito' from 'com defeito'.

    Feature hashing keeps the model size independent of the vocabulary. L2 normalisation prevents a
    long message from getting a probability of exactly 0 or 1.
    """
    words = F.col("words")
    bigrams = F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    terms = reviews.withColumn("words", plain_words(F.col(MESSAGE_COL)))
    terms = terms.withColumn("terms", F.concat(words, bigrams))
    hasher = HashingTF(
        inputCol="terms", outputCol="seen", numFeatures=NUM_HASH_FEATURES, binary=True
    )
    return Normalizer(inputCol="seen", outputCol="features").transform(
        hasher.transform(terms)
    )
