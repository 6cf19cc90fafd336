"""Versioned outputs that are replaced without deleting data.

Each write goes to a new numbered directory, which is committed once Spark writes its ``_SUCCESS`` marker. Readers never
see partial results, a failed run leaves the last committed version in place, and a mistyped target causes no data loss.
A single writer is assumed. Cleanup of superseded versions is left to the owner's retention policy.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from veilframe.functions.quoting import column
from veilframe.plans.ordering import latest_per_key
from veilframe.sources.files import Files

_VERSION_DIR_PATTERN = re.compile(r"v(\d{8})(?:-(.+))?")
_SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    path: str
    label: str


class VersionedDirectory:
    """A directory of numbered output versions: ``v00000001``, ``v00000002-label`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self.files = Files(spark, path)

    def _listing(self) -> list[re.Match]:
        return [
            match
            for name in self.files.names(self.path)
            if (match := _VERSION_DIR_PATTERN.fullmatch(name))
        ]

    def next_path(self, label: str = "") -> str:
        """Return the path for the next version. Numbers of uncommitted versions are not reused."""
        next_version = max((int(match[1]) for match in self._listing()), default=0) + 1
        return f"{self.path}/v{next_version:08d}" + (f"-{label}" if label else "")

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for match in reversed(self._listing()):
            if self.files.exists(f"{self.path}/{match[0]}/{_SUCCESS_MARKER}"):
                yield Version(f"{self.path}/{match[0]}", match[2] or "")

    def current(self) -> str:
        """Return the path of the latest committed version."""
        for version in self.newest_first():
            return version.path
        raise FileNotFoundError(f"{self.path} holds no finished output")

    def write_document(self, filename: str, text: str) -> str:
        """Commit a new version containing one small text file, and return the file's path."""
        version_dir = self.next_path()
        self.files.write_text(f"{version_dir}/{filename}", text)
        self.finish(version_dir)
        return f"{version_dir}/{filename}"

    def finish(self, version_dir: str) -> None:
        """Write the ``_SUCCESS`` marker for a version that was not committed by a DataFrame writer."""
        self.files.write_text(f"{version_dir}/{_SUCCESS_MARKER}", "")


class MergeOnReadTable:
    """A merge-on-read Parquet table that resolves each key to its latest row by ``order``.

    A merge writes only the incoming rows as a delta, so its cost scales with the batch rather than the table. Merges
    are idempotent and order-independent. Once ``max_pending`` deltas accumulate, they are compacted into one delta, or
    into a new full snapshot if their total size is at least 10% of the current snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order: Sequence[str],
        max_pending: int = 16,
    ):
        self._spark = spark
        self._folder = VersionedDirectory(spark, path)
        self._key = key
        self._order = order
        self._max_pending = max_pending

    def exists(self) -> bool:
        return any(self._folder.newest_first())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which must have one row per key."""
        df.write.parquet(self._folder.next_path("full"))

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df``, which must have one row per key, into the table."""
        df.write.parquet(self._folder.next_path("changes"))
        snapshot_path, delta_paths = self._live()
        if len(delta_paths) < self._max_pending:
            return
        get_size = self._folder.files.size
        if snapshot_path and 10 * sum(map(get_size, delta_paths)) < get_size(
            snapshot_path
        ):
            self._latest(self._spark.read.parquet(*delta_paths)).write.parquet(
                self._folder.next_path("folded")
            )
        else:
            self.compact()

    def compact(self) -> None:
        """Rewrite the table as a full snapshot that any Parquet reader can use."""
        self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Only keys with pending changes are deduplicated."""
        snapshot_path, delta_paths = self._live()
        if not delta_paths:
            return self._spark.read.parquet(self._folder.current())
        changes_df = self._spark.read.parquet(*delta_paths)
        if not snapshot_path:
            return changes_df if len(delta_paths) == 1 else self._latest(changes_df)
        snapshot_df = self._spark.read.schema(changes_df.schema).parquet(snapshot_path)
        changed_keys_df = changes_df.select(
            *[column(name).alias(f"_touched_{name}") for name in self._key]
        )
        join_condition = reduce(
            and_,
            [column(name).eqNullSafe(column(f"_touched_{name}")) for name in self._key],
        )
        candidates_df = snapshot_df.join(
            changed_keys_df, join_condition, "left_semi"
        ).unionByName(changes_df)
        return snapshot_df.join(
            changed_keys_df, join_condition, "left_anti"
        ).unionByName(self._latest(candidates_df))

    def _latest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self._key, self._order)

    def _live(self) -> tuple[str | None, list[str]]:
        """Return the paths of the latest snapshot and of later deltas not superseded by a compacted delta."""
        delta_paths, seen_compacted = [], False
        for path, label in self._folder.newest_first():
            if label == "full":
                return path, delta_paths
            if not seen_compacted:
                delta_paths.append(path)
            seen_compacted = seen_compacted or label == "folded"
        return None, delta_paths
