"""Directory operations missing from the DataFrame API, using the session's Hadoop file system configuration."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri: str = self._system.makeQualified(self._new_path(path)).toString()

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self._system.exists(self._new_path(self.uri)):
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._new_path(self.uri))

    def touch(self, relative_path: str) -> None:
        """Create an empty file in the directory."""
        self._system.createNewFile(self._new_path(f"{self.uri}/{relative_path}"))

    def rename(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, both relative to the directory. The destination must not exist."""
        src_path, dst_path = (
            self._new_path(f"{self.uri}/{name}") for name in (src, dst)
        )
        if self._system.exists(dst_path) or not self._system.rename(src_path, dst_path):
            raise OSError(f"Cannot rename {src} to {dst} in {self.uri}.")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        statuses = (
            self._system.globStatus(self._new_path(f"{self.uri}/{pattern}")) or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )
