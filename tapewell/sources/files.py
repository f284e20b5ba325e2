"""Helpers for small marker files stored on the same file system as Spark's tables."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class SharedPath:
    """A Hadoop path wrapper. Paths without a scheme resolve to the cluster's default file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        """Return the fully qualified path, as expected by Spark's readers and catalog."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, as expected by Arrow."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names_within(self) -> list[str]:
        """List the directory's entry names. Return an empty list if it is missing or concurrently deleted."""
        try:
            return [
                status.getPath().getName()
                for status in self._files.listStatus(self._path)
            ]
        except Py4JJavaError as error:
            if (
                error.java_exception.getClass().getSimpleName()
                != "FileNotFoundException"
            ):
                raise
            return []

    def read_text(self) -> str | None:
        """Return the file's text, or None if the file does not exist."""
        if not self.exists():
            return None
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. The path must not already exist."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise OSError(f"cannot create a new folder at {self.uri()}")
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories created by this process."""
        self._files.cancelDeleteOnExit(self._path)
        self._files.delete(self._path, True)
