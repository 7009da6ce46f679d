"""Hadoop FileSystem operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Location":
        """Return the location of ``name`` within this directory."""
        return Location(self._spark, f"{self._text}/{name}")

    def is_file(self) -> bool:
        """Return whether this path is a regular file."""
        return self._store.isFile(self._path)

    def child_names(self, prefix: str) -> list[str]:
        """List sorted child names starting with ``prefix``; empty if the directory is missing."""
        return sorted(path.getName() for path in self._matching(f"{prefix}*"))

    def complete_child_names(self, prefix: str) -> list[str]:
        """List the directories from :meth:`child_names` that contain a ``_SUCCESS`` marker."""
        return sorted(
            path.getParent().getName() for path in self._matching(f"{prefix}*/_SUCCESS")
        )

    def size_bytes(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        return self._store.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._store.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if self._store.exists(target._path) or not self._store.rename(
            self._path, target._path
        ):
            raise OSError(f"Could not move {self._text} to {target._text}")

    def try_dating(self, epoch_millis: int) -> bool:
        """Set the modification time and return whether it took effect. Object stores ignore it."""
        self._store.setTimes(self._path, epoch_millis, -1)
        return (
            self._store.getFileStatus(self._path).getModificationTime() == epoch_millis
        )

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories the caller created."""
        self._store.delete(self._path, True)

    def write_text(self, content: str) -> None:
        """Write a small UTF-8 file."""
        self.write_bytes(content.encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small binary file."""
        stream = self._store.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _matching(self, pattern: str) -> list:
        return [
            status.getPath()
            for status in self._store.globStatus(self.child(pattern)._path)
        ]
