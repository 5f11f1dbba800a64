"""Materialize intermediate tables in the cluster's shared directory.

A materialized table survives executor loss, so its upstream shuffle files are cleaned up as soon as
it is written. An operator then needs only enough local disk for its largest step, not for all steps.
"""

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame

from airtally.folders import drop_materialized, materialize, materialize_with_metrics
from airtally.session import use_default_settings

_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Several copies of each text batch are held in memory during transfer to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "7m",
}

# Tables materialized so far within the current `save_step` call.
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def save(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and return a DataFrame that reads from it."""
    with use_default_settings(rows.sparkSession, _SETTINGS):
        return _register_step_table(materialize(rows))


def save_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `save`, but also compute the aggregates in `metrics` in the same pass."""
    with use_default_settings(rows.sparkSession, _SETTINGS):
        table, metric_values = materialize_with_metrics(rows, **metrics)
    return _register_step_table(table), metric_values


def save_step(step: Callable[..., DataFrame], *args) -> DataFrame:
    """Materialize the result of `step(*args)` and drop the step's intermediate tables.

    Intermediate tables are dropped even if the step fails. Tables saved earlier are unaffected.
    """
    intermediate_tables = []
    context_token = _STEP_TABLES.set(intermediate_tables)
    try:
        result = save(step(*args))
        intermediate_tables.remove(result)
    finally:
        _STEP_TABLES.reset(context_token)
        for table in intermediate_tables:
            drop_materialized(table)
    return _register_step_table(result)


def _register_step_table(table: DataFrame) -> DataFrame:
    _STEP_TABLES.get([]).append(table)
    return table
