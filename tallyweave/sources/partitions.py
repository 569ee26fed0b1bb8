"""Partition-level writes to Parquet tables partitioned by integer columns."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyweave.sources import files, folders

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 16


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that tasks don't have to sort and spill all their rows first.

    If the session already sets this option, its value is left unchanged.
    """
    if spark.conf.get(_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_OPEN_FILES_SETTING)


def append(df: DataFrame, path: str, partition_by: Sequence[str]) -> list[tuple]:
    """Append rows and return the values of the partitions written."""
    return _write_partitioned(df, path, partition_by, "append")


def replace(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    partitions_to_clear: Collection[tuple] = (),
    clustered: bool = False,
) -> None:
    """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions_to_clear``.

    Dynamic partition overwrite skips partitions that receive no rows, which would leave stale
    files in place. Those partitions are overwritten with an empty file.
    Set ``clustered`` to skip the shuffle when the rows are already clustered by partition.
    """
    spark = df.sparkSession
    for values in set(partitions_to_clear) - set(
        _write_partitioned(df, path, partition_by, "overwrite", clustered)
    ):
        partition_dir = folders.join(
            path, *(f"{name}={value}" for name, value in zip(partition_by, values))
        )
        if folders.exists(spark, partition_dir):
            files.write_parquet(
                files.empty_dataframe(spark, df.drop(*partition_by).schema),
                partition_dir,
            )


def _write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str,
    clustered: bool = False,
) -> list[tuple]:
    """Write rows and return their partitions. Rebalancing avoids small files and, unlike ``repartition``, handles skew."""
    observation = Observation()
    clustered_df = df if clustered else df.hint("rebalance", *partition_by)
    observed_df = clustered_df.observe(
        observation, F.collect_set(F.struct(*partition_by)).alias("partitions")
    )
    writer = observed_df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    with unsorted_writes(df.sparkSession) if clustered else nullcontext():
        writer.partitionBy(*partition_by).parquet(
            path, compression=files.HIGH_COMPRESSION_CODEC
        )
    return sorted(map(tuple, observation.get["partitions"]))
