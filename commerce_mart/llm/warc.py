"""Write web pages to WARC archives with revisit records, and read archives as DataFrames."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.llm.execution import repartition_if_small
from commerce_mart.llm.warc_source import COLUMNS, WarcSource
from commerce_mart.operators.joins import skew_join
from commerce_mart.storage import qualify_path
from commerce_mart.workspace import spool

# Below this size, a revisit record saves less than it costs to look up the original.
MIN_REVISIT_BYTES = 1000
PAGE_ID_HEADER = "x-page-id"

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMNS),
    where: Column | str = "true",
) -> DataFrame:
    """Read records from a file or directory, pushing down `where`, a predicate on `columns`.

    Spark caches the filters last pushed down to a Python data source and would apply them to every
    other use of the same DataFrame. Filters applied to the result are therefore not pushed down.
    """
    _register_data_source(spark)
    records_df = (
        spark.read.format("warc")
        .schema(", ".join(f"{name} {COLUMNS[name]}" for name in columns))
        .option("partitionBytes", spark._jconf.filesMaxPartitionBytes())
        .load(qualify_path(spark, path))
    )
    # Pushdown barrier: Spark does not push filters past a predicate it considers nondeterministic.
    return records_df.filter(where).filter(F.spark_partition_id() >= 0)


def write_warc(records: DataFrame, folder: str) -> None:
    """Append rows that follow the WARC data source's schema to a directory of archives."""
    spark = records.sparkSession
    _register_data_source(spark)
    records.write.format("warc").mode("append").save(qualify_path(spark, folder))


def build_page_records(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Build one WARC record per row of `pages` (page_id, url, html), with UTF-8 html as payload.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the highest page_id is
    stored as a response and the rest as revisit records. Null IDs rank lowest and url breaks ties;
    exact duplicate rows produce identical records. Null html is treated as empty, and a null url
    omits the header. Other columns are ignored, and empty input produces no records.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payload_hash = F.sha2(payload, 256).alias("key")
    hashed_df = pages.select("page_id", "url", payload.alias("payload"), payload_hash)
    hashed_df = hashed_df.withColumn("record_id", _record_id("page_id", "url", "key"))
    originals_df = spool(
        hashed_df.filter(F.length("payload") >= min_revisit_bytes)
        .select("key", F.struct("page_id", "url", "record_id").alias("page"))
        .groupBy("key")
        .agg(F.max("page")["record_id"].alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    is_revisit = F.coalesce(F.col("original") != F.col("record_id"), F.lit(False))
    http_headers = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d",
        F.length("payload"),
    )
    other_headers = F.map_from_arrays(
        F.lit([PAGE_ID_HEADER, "WARC-Profile"]),
        F.array(
            F.col("page_id").cast("string"),
            F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        ),
    )
    timestamp = (captured_at or datetime.now(UTC)).astimezone(UTC)
    return skew_join(
        repartition_if_small(hashed_df), originals_df, "key", "left"
    ).select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        "record_id",
        F.lit(f"{timestamp:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, F.col("original")).alias("refers_to"),
        other_headers.alias("other_headers"),
        http_headers.cast("binary").alias("http_headers"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def read_page_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest, record_type and refers_to per archived page.

    Size and SHA-1 are computed from the stored payloads. Revisit records inherit both from the
    referenced response, or get nulls if that response is missing from `folder`.
    """
    page_id = F.col("other_headers")[PAGE_ID_HEADER].try_cast("bigint").alias("page_id")

    def read_records(record_type: str, *columns: str) -> DataFrame:
        required_columns = ["record_type", "other_headers", *columns]
        return read_warc(
            spark, folder, required_columns, F.col("record_type") == record_type
        )

    responses_df = spool(
        read_records("response", "record_id", "payload").select(
            page_id,
            F.length("payload").cast("bigint").alias("payload_bytes"),
            F.sha1("payload").alias("payload_digest"),
            "record_type",
            "record_id",
        )
    )
    revisits_df = read_records("revisit", "refers_to").select(
        page_id, "record_type", F.col("refers_to").alias("record_id")
    )
    originals_df = (
        responses_df.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved_df = skew_join(revisits_df, originals_df, "record_id", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).drop(
        "record_id"
    )


def _register_data_source(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


def _record_id(*columns: str) -> Column:
    """Derive a deterministic UUIDv8 from `columns`, so task retries produce the same ID."""
    digest = F.sha2(F.to_json(F.struct(*columns)), 256)
    uuid_pattern = r"(.{8})(.{4})(.{3})(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-8$3-8$4-$5>")
