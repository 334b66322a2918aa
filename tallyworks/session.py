"""SparkSession helpers and the default settings the jobs are tuned for."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# For wider rows, whole-stage codegen emits a method that is slow to compile and runs no faster.
_MAX_CODEGEN_FIELDS = 20
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.maxFields": str(_MAX_CODEGEN_FIELDS)}

# These settings affect performance, never results. Adaptive query execution (AQE) sizes shuffle
# partitions, chooses broadcast joins from runtime statistics, and splits skewed join partitions.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    **_WIDE_ROW_SETTINGS,
}


def build_session(
    app_name: str = "tallyworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, overridden by ``settings``."""
    new_session = spark.newSession()
    inherited_settings = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_settings.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the block and restore the previous values on exit, even on error."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_write_settings(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily apply the settings for writing ``df``, even if its session was built elsewhere."""
    is_wide = len(df.columns) > _MAX_CODEGEN_FIELDS
    return temporary_settings(df.sparkSession, _WIDE_ROW_SETTINGS if is_wide else {})


def estimate_task_count(
    spark: SparkSession, work_units: int, least: int, most: int
) -> int:
    """Estimate the number of tasks for a workload whose size AQE cannot measure.

    All cores are used if each gets at least ``least`` work units, and no task exceeds ``most``.
    """
    usable_cores = min(spark.sparkContext.defaultParallelism, work_units // least)
    return max(2, usable_cores, math.ceil(work_units / most))
