"""Small-file I/O and directory listing through the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._path.toString()

    def qualified(self) -> str:
        """Return the fully qualified path, with scheme and host, for use on any cluster node."""
        return self._files.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._path)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is a directory. The path must exist."""
        return self._files.getFileStatus(self._path).isDirectory()

    def fingerprint(self) -> str:
        """Return a change-detection token built from the file's modification time and size."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getModificationTime()}-{status.getLen()}"

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last entry name matching a glob pattern, or ``None``."""
        matches = self._files.globStatus(self._path.suffix(f"/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with :meth:`publish`."""
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Write the file atomically via a temporary file. An existing file is never overwritten."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(str(self))
