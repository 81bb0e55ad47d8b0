"""Count rows with observed metrics to avoid an extra scan."""

from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

# monotonically_increasing_id starts each partition at a multiple of this.
_IDS_PER_PARTITION = 2**33


class RowCounter:
    """Count rows during another action. Run one action that reads all `rows`, then call `total`."""

    def __init__(self, source: DataFrame):
        self._source = source
        self._tally = Observation()
        tracking_cols = {
            "_partition": F.spark_partition_id(),
            "_first_in_task": F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0,
        }
        metrics = (
            F.count("*").alias("rows"),
            F.count_if("_first_in_task").alias("tasks"),
            F.collect_set("_partition").alias("partitions"),
        )
        self.rows = (
            source.withColumns(tracking_cols)
            .observe(self._tally, *metrics)
            .drop(*tracking_cols)
        )

    def total(self) -> int:
        """Return the exact row count, rescanning only if the observed metrics are unreliable.

        A task upstream of a shuffle is double-counted if it is rerun, e.g. after executor loss.
        If no rows reach that shuffle, Spark drops the observation and reading it raises an error.
        """
        with suppress(Py4JJavaError):
            metrics = self._tally.get
            if metrics and metrics["tasks"] == len(metrics["partitions"]):
                return metrics["rows"]
        return self._source.count()
