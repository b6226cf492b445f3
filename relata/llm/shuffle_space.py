"""Freeing disk between the steps of a large job."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Queries planned in this block give up their shuffle files as they end.

    Otherwise executors keep the files until the driver's JVM has collected
    the query's objects, which may take half an hour. A job that stores its
    results between steps needs the disk of one step only.
    """
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)
