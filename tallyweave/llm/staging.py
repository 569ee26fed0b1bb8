"""Run multi-pass operators and clean up their intermediate data, leaving only the result on disk."""

from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallyweave.sources.scratch import materialize, materialize_with_cleanup

STAGING_SETTINGS = {
    # Every pass materializes its output, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}

_settings_lock = Lock()
_active_run_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


def run_staged(spark: SparkSession, build_result: Callable[[], DataFrame]) -> DataFrame:
    """Run ``build_result``, materialize its output in the shared checkpoint directory, and drop intermediate tables.

    STAGING_SETTINGS apply to the session during the run, and the original values are restored afterwards.
    """
    with _use_staging_settings(spark):
        return materialize_with_cleanup(spark, build_result)


def with_deterministic_order(df: DataFrame) -> DataFrame:
    """Materialize ``df`` if its plan contains an exchange, so that row order is stable across task retries."""
    return (
        materialize(df)
        if "Exchange" in df._jdf.queryExecution().executedPlan().toString()
        else df
    )


@contextmanager
def _use_staging_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply STAGING_SETTINGS. With concurrent runs, the first applies them and the last reverts them."""
    with _settings_lock:
        if not _active_run_counts[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in STAGING_SETTINGS
            }
            _apply_settings(spark, STAGING_SETTINGS)
        _active_run_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_run_counts[spark] -= 1
            if not _active_run_counts[spark]:
                del _active_run_counts[spark]
                _apply_settings(spark, _original_settings.pop(spark))


def _apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    for name, value in settings.items():
        spark.conf.set(name, value)
