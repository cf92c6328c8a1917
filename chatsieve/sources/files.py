"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory path, specified as for ``spark.read``."""

    def __init__(self, spark: SparkSession, location: str):
        self._apache = spark._jvm.org.apache
        self._path = self._apache.hadoop.fs.Path(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, regardless of how the location was specified."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def row_groups(self) -> int:
        """Return the number of row groups in this Parquet file, which limits read parallelism."""
        reader = self._apache.parquet.hadoop.ParquetFileReader
        return reader.readFooter(self._files.getConf(), self._path).getBlocks().size()

    def names(self) -> list[str]:
        """Return the names of this directory's direct children, or ``[]`` if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Atomically create an empty file."""
        self._files.create(self._path).close()

    def remove(self) -> None:
        """Recursively delete a file or directory that the caller created earlier in this run."""
        self._files.delete(self._path, True)
