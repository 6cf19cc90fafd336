"""Staged overwrites of output directories, in a layout that needs no special reader.

New directories are written to a staging path and renamed into the target only once all are complete, so a failed write
leaves the target unchanged. Replaced directories are archived under ``<target>/_superseded``, which readers ignore.
They are never deleted, so a mistyped target causes no data loss. Requires a single writer and atomic renames.
"""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from veilframe.sources.files import Files

# Use a Hive-style name so that Spark's partition discovery finds the files when reading the target.
CURRENT_PARTITION = "edition=current"


@contextmanager
def staging(files: Files, target: str) -> Iterator[str]:
    """Yield a unique staging path that readers of ``target`` ignore. Anything left there is deleted on exit."""
    staging_dir = f"{target}/_staging-{uuid.uuid4().hex}"
    try:
        yield staging_dir
    finally:
        files.remove(staging_dir)


@contextmanager
def replacing(
    spark: SparkSession,
    target: str,
    outdated: Callable[[str], bool] = lambda name: False,
) -> Iterator[str]:
    """Yield a staging path and, on success, move the directories written there into ``target``.

    Existing directories are archived if they have the same name as a staged one or match ``outdated``.
    """
    fs = Files(spark, target)
    with staging(fs, target) as staging_dir:
        yield staging_dir
        staged_names = {
            name for name in fs.names(staging_dir) if not name.startswith(("_", "."))
        }
        superseded_names = {
            name for name in fs.names(target) if name in staged_names or outdated(name)
        }
        archive_dir = f"{target}/_superseded/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
        for name in sorted(staged_names | superseded_names):
            if name in superseded_names:
                fs.move(f"{target}/{name}", f"{archive_dir}/{name}")
            if name in staged_names:
                fs.move(f"{staging_dir}/{name}", f"{target}/{name}")
