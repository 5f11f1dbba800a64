"""Spark session configuration. Jobs run on any session; `build_session` is a convenience helper."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

_MIN_CLUSTER_PARTITIONS = 200
_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session that defaults to UTC. Omit `master` when using spark-submit."""
    builder = SparkSession.builder.appName("airtally")
    if master is not None:
        builder = builder.master(master)
    builder = builder.config(
        map={"spark.sql.session.timeZone": "UTC", **(settings or {})}
    )
    return builder.getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `settings`, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager:
    """Temporarily apply any `settings` that are not explicitly set on the session."""
    defaults = {
        name: value
        for name, value in settings.items()
        if spark.conf.get(name, None) is None
    }
    return changed_settings(spark, defaults)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the block exits. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(rows: DataFrame) -> AbstractContextManager:
    """Temporarily increase shuffle partitions if `rows` is too large for the current setting."""
    num_partitions = max(
        get_shuffle_partitions(rows), ceil(rows.count() / _ROWS_PER_TASK)
    )
    return changed_settings(
        rows.sparkSession, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


def get_state_partitions(spark: SparkSession) -> int:
    """Return the state store partition count: the session setting or a cluster-based default."""
    context = spark.sparkContext
    min_partitions = (
        1 if context.master.startswith("local") else _MIN_CLUSTER_PARTITIONS
    )
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured_partitions or max(context.defaultParallelism, min_partitions))


def register_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so it need not be installed on the executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
