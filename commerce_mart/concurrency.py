"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# A failed action raises one of these, depending on whether PySpark wraps the JVM exception.
SPARK_ERRORS = (PySparkException, Py4JJavaError)


def run_concurrently(
    spark: SparkSession, actions: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Return each action's result by name. A failure is raised only after all actions finish."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action))
            for name, action in actions.items()
        }
    return {name: future.result() for name, future in futures.items()}
