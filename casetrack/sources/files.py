"""File operations for publishing tables on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFiles:
    """A Hadoop FileSystem wrapper for small files, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str, pattern: str) -> list[str]:
        """List the names in a directory that match a glob pattern, in sorted order."""
        statuses = self._system.globStatus(self._path(f"{directory}/{pattern}")) or []
        return [status.getPath().getName() for status in statuses]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of the path, for non-Spark readers."""
        return self._system.makeQualified(self._path(path)).toUri().toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._path(path))

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, directory: str, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._path(f"{directory}/.{uuid4().hex}.draft")
        target_path = self._path(f"{directory}/{name}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"another writer created {directory}/{name} first")

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise FileExistsError(f"could not move {source} to {target}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory written by this run."""
        self._system.delete(self._path(directory), True)

    def remove_on_exit(self, directory: str) -> None:
        """Mark a directory just written by this run for deletion when the application exits."""
        self._system.deleteOnExit(self._path(directory))
