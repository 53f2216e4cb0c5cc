"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_input_files(df: DataFrame) -> Sequence[str]:
    """Return ``DataFrame.inputFiles`` as a JVM array, so paths can be counted without copying them to Python."""
    return df._jdf.inputFiles()


def get_input_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including empty files, without copying the paths to Python."""
    spark = df.sparkSession
    files = get_input_files(df)
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jvm.scala.Predef.genericWrapArray(files).toSeq()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def fetch_paths(spark: SparkSession, paths: Sequence) -> list[str]:
    """Copy an array of paths from the JVM in one call. A call per entry would take minutes for a large directory."""
    return (
        spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")
        if len(paths)
        else []
    )


class FileSystem:
    """Inspects, copies and renames paths on any filesystem accessible to the session. Never deletes data."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _locate(self, uri: str):
        path = self._path(uri)
        return path.getFileSystem(self._settings), path

    def exists(self, uri: str) -> bool:
        """Return whether a file or directory exists at ``uri``."""
        fs, path = self._locate(uri)
        return fs.exists(path)

    def size_of(self, uri: str) -> int:
        """Return the file size in bytes."""
        fs, path = self._locate(uri)
        return fs.getFileStatus(path).getLen()

    def require_absent(self, *uris: str) -> None:
        """Raise ``FileExistsError`` if any path exists, so jobs can fail fast on existing output."""
        for uri in uris:
            if self.exists(uri):
                raise FileExistsError(f"{uri} already exists")

    def make_folder(self, uri: str) -> str:
        """Create a directory if it does not exist and return its fully qualified URI."""
        fs, path = self._locate(uri)
        fs.mkdirs(path)
        return self.qualified(uri)

    def qualified(self, uri: str) -> str:
        """Return the fully qualified URI of a path, which resolves consistently on every node."""
        fs, path = self._locate(uri)
        return fs.makeQualified(path).toString()

    def names_in(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        fs, path = self._locate(directory)
        if not fs.exists(path):
            return []
        paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            fs.listStatus(path)
        )
        return sorted(uri.rpartition("/")[2] for uri in fetch_paths(self._spark, paths))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if ``target`` already exists."""
        self.require_absent(target)
        fs, path = self._locate(source)
        if not fs.rename(path, self._path(target)):
            raise OSError(f"Cannot rename {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file or directory to any filesystem, streaming through the driver. Fails if ``target`` exists."""
        self.require_absent(target)
        file_util = self._spark._jvm.org.apache.hadoop.fs.FileUtil
        delete_source = False
        file_util.copy(
            *self._locate(source), *self._locate(target), delete_source, self._settings
        )

    def write_note(self, uri: str, text: str) -> None:
        """Write a short string to a new file."""
        fs, path = self._locate(uri)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_note(self, uri: str) -> str:
        """Read a small text file."""
        fs, path = self._locate(uri)
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
