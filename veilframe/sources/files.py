"""File system operations through the Hadoop FileSystem API, using Spark's Hadoop configuration."""

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(str(location)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if there is no such directory."""
        if not self.is_folder(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size of a file, or the recursive size of a directory, in bytes."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only for intermediate data that the caller has just written."""
        self._system.delete(self._path(path), True)

    def create_scratch(self, path: str) -> None:
        """Create a temporary directory that is deleted on application exit. The path must not already exist."""
        if self.exists(path) or not self._system.mkdirs(self._path(path)):
            raise OSError(f"Could not create {path}")
        self._system.deleteOnExit(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file. The path must not already exist."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
