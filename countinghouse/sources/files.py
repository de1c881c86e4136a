"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from hashlib import sha256
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path. The folder does not need to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._path, name)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of this folder's immediate files and subfolders."""
        if not self._fs.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._fs.mkdirs(self._child(name))
        self._fs.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"


def file_versions(df: DataFrame) -> dict[str, str]:
    """Return input file names, keyed by a hash of each file's path, size and modification time.

    The result is empty unless the DataFrame is a plain file scan with no filters or other transformations.
    """
    if df._jdf.queryExecution().analyzed().nodeName() != "LogicalRelation":
        return {}
    jvm = df.sparkSession._jvm
    hadoop_conf = df.sparkSession._jsc.hadoopConfiguration()
    versions = {}
    new_path = jvm.org.apache.hadoop.fs.Path
    new_uri = jvm.java.net.URI
    for uri in df.inputFiles():
        path = new_path(new_uri(uri))
        status = path.getFileSystem(hadoop_conf).getFileStatus(path)
        digest = sha256(
            f"{uri} {status.getLen()} {status.getModificationTime()}".encode()
        ).hexdigest()[:20]
        versions[digest] = uri.rsplit("/", 1)[1]
    return versions
