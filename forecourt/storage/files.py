"""Directory listings and marker files on any file system accessible to the Spark session."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Used only for metadata and small marker files, never table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._at("")).toUri().toASCIIString()

    def make(self) -> None:
        self._files.mkdirs(self._at(""))

    def has(self, name: str = "") -> bool:
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def has_match(self, pattern: str) -> bool:
        return bool(self._files.globStatus(self._at(pattern)))

    def names(self, subdir: str = "") -> list[str]:
        """Return a subdirectory's sorted entry names, or an empty list if it is missing. Other errors propagate."""
        if not self.has(subdir):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )

    def listing(self, subdir: str) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of each entry in a subdirectory."""
        entries = self._files.listStatus(self._at(subdir))
        return sorted(
            (entry.getPath().getName(), entry.getLen(), entry.getModificationTime())
            for entry in entries
        )

    def size_in_bytes(self, subdir: str) -> int:
        return self._files.getContentSummary(self._at(subdir)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._at(name)):
            raise FileExistsError(f"Another writer has created {self / name}.")

    def remove(self, subdir: str) -> None:
        self._files.delete(self._at(subdir), True)
