"""Folder operations on whichever file system Spark is configured for."""

from collections.abc import Iterable
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._markers: set[str] = set()
        hadoop_path = _get_hadoop_class(spark, "fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._system.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.uri}/{name}"

    def names(self) -> list[str]:
        """List the entry names in the folder, excluding hidden entries."""
        if not self._system.exists(self._path):
            return []
        paths = _get_hadoop_class(self._spark, "fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch all paths in one call: each JVM round trip costs more than listing a small folder.
        joined_paths = getattr(
            self._spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        _, *names = f",{joined_paths}".split(f",{self.uri.rstrip('/')}/")
        return [name for name in names if not name.startswith(("_", "."))]

    def holds_folder(self, name: str) -> bool:
        """Return whether an entry is a folder."""
        return self._system.isDirectory(self._entry(name))

    def touch(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._system.create(self._entry(name), False).close()
        self._markers.add(name)

    def withdraw(self, name: str) -> None:
        """Delete a marker file created by this instance."""
        self._markers.remove(name)
        self._system.delete(self._entry(name), False)

    def write_text(self, name: str, chunks: Iterable[str]) -> None:
        """Write a text file in chunks."""
        with closing(self._system.create(self._entry(name), True)) as file:
            for chunk in chunks:
                file.write(chunk.encode())

    def read_text(self, name: str) -> str:
        """Return the full contents of a small text file."""
        with closing(self._system.open(self._entry(name))) as file:
            return file.readAllBytes().decode()

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")


class OwnedFolder(Folder):
    """A folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self._system.exists(self._path):
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)

    def remove_file(self, name: str) -> None:
        """Delete one file from the folder."""
        self._system.delete(self._entry(name), False)


def _get_hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.{class_name}")
