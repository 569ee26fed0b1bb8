"""Blue/green directories for tables that must be updated atomically."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tallyweave.errors import MissingTableError
from tallyweave.sources import folders

_SLOTS = ("blue", "green")


class BlueGreenReleases:
    """Two alternating directories: readers use one while the next release is written to the other.

    A release is visible only once committed, so an interrupted job leaves the previous one active.
    The files of release N remain until the write of release N + 2 begins. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.folder = base_dir
        self._released = folders.Milestones(spark, folders.join(base_dir, "_released"))

    def count(self) -> int:
        """Return the number of committed releases."""
        return self._released.following()

    def current(self) -> str:
        """Return the directory of the latest committed release."""
        count = self.count()
        if not count:
            raise MissingTableError(
                f"nothing has been completely written to {self.folder}"
            )
        return self._slot(count - 1)

    def recent(self, release_id: int) -> str:
        """Return the directory of a release by its zero-based ID. Only the latest two releases are available."""
        if self.count() - release_id not in (1, 2):
            raise MissingTableError(
                f"release {release_id} of {self.folder} is not among the last two"
            )
        return self._slot(release_id)

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield the directory for the next release, and commit the release if the block succeeds."""
        release_id = self.count()
        yield self._slot(release_id)
        self._released.record(release_id)

    def _slot(self, release_id: int) -> str:
        return folders.join(self.folder, _SLOTS[release_id % len(_SLOTS)])
