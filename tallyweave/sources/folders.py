"""Directory operations that use the Hadoop FileSystem API to support any cluster storage."""

from bisect import bisect_left
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

from tallyweave.errors import MissingTableError

_COMPLETE = "_COMPLETE"


def join(base_dir: str, *parts: str) -> str:
    """Join path segments onto ``base_dir``, which may be a path or a URI."""
    return "/".join([str(base_dir).rstrip("/"), *parts])


def from_uri(uri: str) -> str:
    """Decode a percent-encoded file URI reported by Spark into a path."""
    return unquote(uri)


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List the names directly inside a directory, or return an empty list if it doesn't exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each file directly inside a directory, keyed by name."""
    fs, hadoop_path = get_filesystem_and_path(spark, directory)
    return {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It has no content, so readers can never see a partial write."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, True).close()


def mark_complete(spark: SparkSession, table_path: str) -> None:
    """Write the completion marker that makes a table readable. A full overwrite deletes it with the old files."""
    touch(spark, join(table_path, _COMPLETE))


def is_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether a table exists and its last full write completed."""
    return exists(spark, join(table_path, _COMPLETE))


def require_complete(spark: SparkSession, table_path: str) -> None:
    """Raise if a table is missing or incomplete."""
    if not is_complete(spark, table_path):
        raise MissingTableError(f"there is no completely written table at {table_path}")


@dataclass(frozen=True)
class Milestones:
    """A durable log of sequential commits, numbered from 0, with one empty marker file per commit."""

    spark: SparkSession
    folder: str

    def following(self) -> int:
        """Return the next commit number, using binary search because a stream accumulates many commits."""
        fs, log_dir = get_filesystem_and_path(self.spark, self.folder)

        def is_uncommitted(number: int) -> bool:
            return not fs.exists(log_dir.suffix(f"/{number}"))

        upper_bound = 1
        while not is_uncommitted(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2,
            upper_bound - 1,
            key=is_uncommitted,
        )

    def record(self, number: int) -> None:
        """Write the marker file for a commit."""
        touch(self.spark, join(self.folder, str(number)))

    def __contains__(self, number: int) -> bool:
        return exists(self.spark, join(self.folder, str(number)))
