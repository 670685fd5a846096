"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd Parquet writer. Dictionary encoding is off for double and bigint columns, which rarely repeat."""
    numeric_columns = [
        name for name, dtype in df.dtypes if dtype in ("double", "bigint")
    ]
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False for name in numeric_columns
    }
    return df.write.format("parquet").options(compression="zstd", **encoding_options)


def input_size_exceeds(df: DataFrame, threshold_bytes: int) -> bool:
    """Return whether the input files of ``df`` total more than ``threshold_bytes``, stopping as soon as they do."""
    sizes = (
        Folder(df.sparkSession, unquote(file)).size("") for file in df.inputFiles()
    )
    return any(running_total > threshold_bytes for running_total in accumulate(sizes))


class Folder:
    """A folder on a Hadoop file system. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._at("").getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a path within the folder. An existing target is never overwritten."""
        if self.exists(target) or not self._fs.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"could not move {self / source} to {self / target}")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str):
        return self._to_path(self / name)


class TemporaryFolder(Folder):
    """A new, uniquely named folder under ``parent`` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._at(""))

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._fs.delete(self._at(""), True)
        self._fs.cancelDeleteOnExit(self._at(""))
