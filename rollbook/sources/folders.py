"""Folder operations on any Hadoop-compatible file system."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession


def write_marked(df: DataFrame, location: str, mode: str = "error") -> None:
    """Write Parquet followed by a ``_SUCCESS`` marker, regardless of the cluster's default."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(location, mode)


class Folder:
    """A location on a Hadoop file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path().getFileSystem(spark._jsc.hadoopConfiguration())

    def _path(self, child: str = ""):
        return self._path_class(f"{self.location}/{child}")

    @property
    def uri(self) -> str:
        """The fully qualified URI of the location."""
        return self._system.makeQualified(self._path()).toString()

    def exists(self, child: str = "") -> bool:
        return self._system.exists(self._path(child))

    def is_empty_file(self) -> bool:
        status = self._system.getFileStatus(self._path())
        return status.isFile() and status.getLen() == 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths under this folder that match a glob pattern."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def file_count(self) -> int:
        """Count the files under this folder recursively."""
        return self._system.getContentSummary(self._path()).getFileCount()

    def files(self) -> Iterator[tuple[str, int]]:
        """Yield the path and size of each file under this folder recursively."""
        statuses = self._system.listFiles(self._path(), True)
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().toString(), status.getLen()

    def move(self, source: str, destination: str) -> None:
        self._system.mkdirs(self._path(destination).getParent())
        if not self._system.rename(self._path(source), self._path(destination)):
            raise OSError(f"can't move {source} to {destination} in {self.location}")

    def write(self, child: str, content: bytes) -> None:
        """Create a file atomically by writing it under a hidden name and renaming it."""
        folder, _, name = child.rpartition("/")
        stream = self._system.create(self._path(f"{folder}/_{name}"), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(f"{folder}/_{name}", child)

    def new_child(self, name: str) -> "OwnFolder":
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        if self.exists(name):
            raise FileExistsError(f"{self.location}/{name}")
        self._system.mkdirs(self._path(name))
        return OwnFolder(f"{self.location}/{name}", self._system, self._path(name))


class OwnFolder:
    """A folder created by this process. Only these folders can be deleted."""

    def __init__(self, location: str, file_system, path):
        self.location = location
        self._system = file_system
        self._path = path

    def remove(self) -> None:
        if not self._system.delete(self._path, True) and self._system.exists(
            self._path
        ):
            raise OSError(f"can't remove {self.location}")

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
