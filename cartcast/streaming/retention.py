"""Clean up folders superseded by compaction so they do not pile up in a long-running stream."""

import time
from collections import deque

from cartcast.sources import files
from cartcast.sources.store import Store
from cartcast.streaming.reorder import ReorderBuffer

# How long an obsolete folder is retained for readers still using an earlier version.
RETENTION_SETTING = "spark.cartcast.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 86_400


class RetentionCleaner:
    """Deletes folders written by the current stream run once unused for the retention period.

    Folders from earlier runs are never deleted; ``Store.obsolete_folders`` lists those.
    """

    def __init__(self) -> None:
        self._own: set[str] = set()
        self._retired: deque[tuple[float, str]] = deque()

    def follow(self, previous: Store, current: Store) -> None:
        """Record a commit made by this run and delete any expired folders."""
        in_use = _folders_in_use(current)
        now = time.monotonic()
        self._own |= in_use - _folders_in_use(previous)
        self._retired.extend((now, folder) for folder in self._own - in_use)
        self._own &= in_use
        retention_seconds = float(
            current.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS))
        )
        while self._retired and self._retired[0][0] + retention_seconds <= now:
            files.remove(current.spark, self._retired.popleft()[1])


def _folders_in_use(store: Store) -> set[str]:
    buffer_folders = {f"{store.path}/{run.folder}" for run in ReorderBuffer(store).runs}
    return buffer_folders.union(*map(store.folders, store.tables))
