"""Send prompts to a backend from Spark tasks and persist every reply."""

import logging
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_mart.functions import model_io
from commerce_mart.functions.nulls import present
from commerce_mart.inference.backends import Backend
from commerce_mart.mart import reviews as review_rules
from commerce_mart.operators.joins import skew_join
from commerce_mart.storage import exists
from commerce_mart.workspace import spool

CALL_LOG_SCHEMA = "prompt_sha256 string, reply string, error string"

log = logging.getLogger(__name__)


class ModelOutageError(RuntimeError):
    """Raised when every model call in a run fails."""


@dataclass(frozen=True)
class BatchModel:
    """Wraps a backend with a Parquet call log at `log_path`; use one log per model.

    The log acts as a cache: a prompt with a logged reply is never resent, so a rerun pays only for
    new and failed prompts. At most `tasks` times `calls_per_task` calls are in flight, and `tasks`
    defaults to the number of cores.

    Replies are committed in waves of about `prompts_per_task` per task. Losing an executor repeats
    only its calls in the current wave, and an interrupted job loses at most that wave.

    The number of failed calls is logged as a warning. With `stop_on_outage`, a run in which every
    call fails raises ModelOutageError instead.
    """

    backend: Backend
    log_path: str
    tasks: int | None = None
    calls_per_task: int = 4
    prompts_per_task: int = 10_000
    stop_on_outage: bool = False

    def ask(self, df: DataFrame) -> DataFrame:
        """Add a `reply` for each row's `prompt`; null if the prompt is null or its call failed.

        Calls run eagerly, once per distinct prompt. The result only reads replies from the log.
        """
        spark = df.sparkSession
        keyed = df.withColumn("prompt_sha256", F.sha2("prompt", 256))
        pending = (
            keyed.select("prompt_sha256", "prompt").filter(present("prompt")).distinct()
        )
        if exists(spark, self.log_path):
            pending = pending.join(self._replies(spark), "prompt_sha256", "left_anti")
        self._send(spool(pending))
        return skew_join(keyed, self._replies(spark), "prompt_sha256", "left").drop(
            "prompt_sha256"
        )

    def _send(self, prompts: DataFrame) -> None:
        spark = prompts.sparkSession
        num_prompts = prompts.count()
        prior_failures = self._failures(spark) if exists(spark, self.log_path) else 0
        # The calls are I/O-bound, so the partition count must not depend on data size.
        num_tasks = self.tasks or spark.sparkContext.defaultParallelism
        process_partition = partial(
            _call_backend_batches, backend=self.backend, threads=self.calls_per_task
        )
        for wave_prompts in _in_waves(
            prompts, math.ceil(num_prompts / (num_tasks * self.prompts_per_task))
        ):
            calls = wave_prompts.repartition(num_tasks, "prompt_sha256").mapInArrow(
                process_partition, CALL_LOG_SCHEMA
            )
            calls.write.mode("append").parquet(self.log_path)

        if num_failed := self._failures(spark) - prior_failures:
            message = f"{num_failed} of {num_prompts} model calls failed; their errors are in {self.log_path}"
            if self.stop_on_outage and num_failed == num_prompts:
                raise ModelOutageError(message)
            log.warning(message)

    def _failures(self, spark: SparkSession) -> int:
        return (
            spark.read.schema(CALL_LOG_SCHEMA)
            .parquet(self.log_path)
            .filter(present("error"))
            .count()
        )

    def _replies(self, spark: SparkSession) -> DataFrame:
        calls = (
            spark.read.schema(CALL_LOG_SCHEMA)
            .parquet(self.log_path)
            .filter(present("reply"))
        )
        return calls.groupBy("prompt_sha256").agg(F.min("reply").alias("reply"))


def _call_backend_batches(
    batches: Iterator[pa.RecordBatch], backend: Backend, threads: int
) -> Iterator[pa.RecordBatch]:
    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            results = list(
                pool.map(partial(_call_backend, backend), batch["prompt"].to_pylist())
            )
            yield pa.record_batch(
                {
                    "prompt_sha256": batch["prompt_sha256"],
                    "reply": pa.array([reply for reply, _ in results], pa.string()),
                    "error": pa.array([error for _, error in results], pa.string()),
                }
            )


def _call_backend(backend: Backend, prompt: str) -> tuple[str | None, str | None]:
    """Return (reply, None) or (None, error). A backend exception must never fail the job."""
    try:
        reply = backend(
            prompt, max_tokens=model_io.MAX_TOKENS, temperature=model_io.TEMPERATURE
        )
        return reply.encode(errors="replace").decode(), None
    except Exception as exc:
        return None, repr(exc)


def _in_waves(prompts: DataFrame, waves: int) -> Iterator[DataFrame]:
    """Split prompts into waves by hash, partitioned on disk to avoid a full scan per wave."""
    if waves <= 1:
        yield prompts
        return
    with_wave = prompts.withColumn("wave", F.pmod(F.xxhash64("prompt_sha256"), waves))
    partitioned = spool(with_wave.hint("rebalance", "wave"), partition_by="wave")
    yield from (partitioned.filter(F.col("wave") == wave) for wave in range(waves))


def score_requests(requests: DataFrame, model: BatchModel) -> DataFrame:
    """Return review_id, order_id and the model's verdict for each prepared request."""
    replies = model.ask(requests.select("review_id", "order_id", "prompt"))
    return review_rules.parse_replies(replies).select(
        "review_id", "order_id", "verdict.*"
    )


def score_with_model(reviews: DataFrame, model: BatchModel) -> DataFrame:
    """Build the review fact table, with the model scoring each eligible message untruncated."""
    prompt = F.when(
        review_rules.is_eligible_for_scoring(),
        model_io.prompt(F.col(review_rules.MESSAGE_COL)),
    )
    replies = model.ask(
        review_rules.mask_ineligible_messages(reviews).withColumn("prompt", prompt)
    )
    return review_rules.build_review_fact(
        review_rules.parse_replies(replies), F.col("verdict")
    )
