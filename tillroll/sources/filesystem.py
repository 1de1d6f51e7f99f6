"""File utilities built on the Hadoop FileSystem API, so they work wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system that the session is configured for. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path_class(self.path).getFileSystem(hadoop_conf)

    def uri(self) -> str:
        """Return the directory's fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._resolve("")).toUri().toString()

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._resolve(name))

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subdirectories."""
        return self._fs.getContentSummary(self._resolve("")).getLength()

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in `subfolder`, skipping hidden entries as Spark does."""
        if not self.exists(subfolder):
            return []
        entries = self._fs.listStatus(self._resolve(subfolder))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(
                self._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
            ).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        target_path = self._resolve(name)
        temp_path = self._path_class(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name}")
