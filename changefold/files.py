"""Hadoop file system operations that Spark's readers and writers don't provide."""

import posixpath
import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on any Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root_path).toString()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @staticmethod
    def hidden_name() -> str:
        """Return a unique temporary name that hides an in-progress write from Spark's readers."""
        return f"_unfinished-{uuid.uuid4().hex}"

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._at(""))

    def exists(self, name: str) -> bool:
        """Return whether the named file or directory exists."""
        return self._fs.exists(self._at(name))

    def names(self, pattern: str, last: int | None = None) -> list[str]:
        """List names matching a glob pattern in ascending order, optionally only the final ``last`` entries."""
        statuses = (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
            )
            or ()
        )
        indexes = range(
            0 if last is None else max(len(statuses) - last, 0), len(statuses)
        )
        return [
            statuses[index].getPath().toString().removeprefix(f"{self.path}/")
            for index in indexes
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, src: str, dst: str) -> None:
        """Rename a file or directory. The destination must not already exist."""
        if self.exists(dst) or not self._fs.rename(self._at(src), self._at(dst)):
            raise FileExistsError(f"{self.path}/{dst}")

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_name = posixpath.join(posixpath.dirname(name), self.hidden_name())
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
