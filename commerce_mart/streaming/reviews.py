"""Streaming review scoring and seller complaint alerts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commerce_mart.functions.times import week_start
from commerce_mart.mart.reviews import (
    ANSWERED_AT_COL,
    MESSAGE_COL,
    REVIEW_COLUMNS,
    score_with_lexicon,
)
from commerce_mart.operators.frames import deduplicate_within_batches
from commerce_mart.operators.joins import skew_join
from commerce_mart.sinks.batches import UpsertTable, BatchRingBuffer
from commerce_mart.sinks.lookup import LookupTable
from commerce_mart.storage import exists
from commerce_mart.workspace import spool

_SELLER_WEEK_KEY = ("seller_id", "week_start")
_ANSWER_TIMES_SCHEMA = "first_answer timestamp_ntz, last_answer timestamp_ntz"
_COMPLAINTS_SCHEMA = (
    f"seller_id string, week_start date, order_id string, {_ANSWER_TIMES_SCHEMA}"
)
_ALERTS_SCHEMA = f"seller_id string, week_start date, complaint_orders bigint, {_ANSWER_TIMES_SCHEMA}"


def score_new_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate and score a stream of reviews to build the review fact table.

    The deduplication state stores a digest of each message instead of its text.
    """
    projected_reviews = reviews.select(*REVIEW_COLUMNS)
    hashed_reviews = deduplicate_within_batches(projected_reviews).withColumn(
        "digest", F.unhex(F.sha2(MESSAGE_COL, 256))
    )
    return score_with_lexicon(
        hashed_reviews.dropDuplicates(hashed_reviews.drop(MESSAGE_COL).columns)
    )


def complaints(reviews: DataFrame) -> DataFrame:
    """Return the order_id and answer time of one- and two-star reviews."""
    return (
        reviews.filter(F.col("review_score").between(1, 2))
        .select("order_id", ANSWERED_AT_COL)
        .dropna()
    )


class SellerAlerts:
    """Track the weeks in which at least `min_orders` of a seller's orders received a complaint.

    Each micro-batch looks up the sellers of its orders, appends them to a complaint history
    partitioned by week, and recomputes only the affected seller-weeks. Complaints are aggregated to
    one row per order and week before the seller join, which a streaming join could not do.
    """

    def __init__(
        self, spark: SparkSession, folder: str, items: DataFrame, min_orders: int
    ):
        self._spark = spark
        self._ledger = f"{folder}/ledger"
        self._min_orders = min_orders
        order_sellers = items.select("order_id", "seller_id").dropna()
        self._sellers = LookupTable(
            order_sellers, "order_id", f"{folder}/order_sellers"
        )
        self._recent = BatchRingBuffer(
            spark, f"{folder}/recent", _COMPLAINTS_SCHEMA, fold=self._file_away
        )
        self._alerts = UpsertTable(
            spark,
            f"{folder}/alerts",
            StructType.fromDDL(_ALERTS_SCHEMA),
            _SELLER_WEEK_KEY,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the alerts from one micro-batch of `complaints`."""
        order_complaints = spool(
            batch_df.groupBy(
                "order_id", week_start(ANSWERED_AT_COL).alias("week_start")
            ).agg(
                F.min(ANSWERED_AT_COL).alias("first_answer"),
                F.max(ANSWERED_AT_COL).alias("last_answer"),
            )
        )
        seller_complaints = spool(self._sellers.join(order_complaints))
        self._recent.add(seller_complaints, batch_id)

        affected_keys = seller_complaints.select(*_SELLER_WEEK_KEY).distinct()
        # Safe to collect: the number of distinct weeks does not grow with the data volume.
        weeks = [
            week
            for (week,) in seller_complaints.select("week_start").distinct().collect()
        ]
        weekly_counts = (
            skew_join(
                self._entries_of(weeks), affected_keys, _SELLER_WEEK_KEY, "left_semi"
            )
            .groupBy(*_SELLER_WEEK_KEY)
            .agg(
                F.count_distinct("order_id").alias("complaint_orders"),
                F.min("first_answer").alias("first_answer"),
                F.max("last_answer").alias("last_answer"),
            )
        )
        self._alerts.upsert(
            weekly_counts.filter(F.col("complaint_orders") >= self._min_orders),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _file_away(self, seller_complaints: DataFrame) -> None:
        """Append to the complaint history. Safe to retry, as duplicates do not affect the counts."""
        writer = seller_complaints.hint("rebalance", "week_start").write.mode("append")
        writer.partitionBy("week_start").parquet(self._ledger)

    def _entries_of(self, weeks: list[date]) -> DataFrame:
        recent_complaints = self._recent.read().filter(F.col("week_start").isin(weeks))
        partition_paths = (f"{self._ledger}/week_start={week}" for week in weeks)
        existing_paths = [path for path in partition_paths if exists(self._spark, path)]
        if not existing_paths:
            return recent_complaints
        reader = self._spark.read.schema(_COMPLAINTS_SCHEMA).option(
            "basePath", self._ledger
        )
        return recent_complaints.unionByName(reader.parquet(*existing_paths))
