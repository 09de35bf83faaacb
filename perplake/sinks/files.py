"""File and directory operations using the same Hadoop file systems and credentials as Spark."""

from collections.abc import Iterable
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory identified by a URI such as `s3a://...` or `hdfs://...`, or by a plain path."""

    def __init__(self, spark: SparkSession, uri: str):
        self._context = spark.sparkContext
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("Path")(uri)
        self._file_system = self._path.getFileSystem(self._settings)

    def _hadoop(self, class_name: str):
        return getattr(self._context._jvm, f"org.apache.hadoop.fs.{class_name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme and host that Spark would default to."""
        return self._file_system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def last_match(self) -> str | None:
        """Treat this path as a glob and return the lexicographically last matching file name, if any."""
        matches = self._file_system.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str | Iterable[str], *, replace: bool = False) -> None:
        """Write a string or a stream of chunks via a hidden temp file and rename, so readers never see a partial file.

        Fails if the file already exists, unless `replace` is set.
        """
        self.write_bytes(
            (chunk.encode() for chunk in ([text] if isinstance(text, str) else text)),
            replace=replace,
        )

    def write_bytes(self, chunks: Iterable[bytes], *, replace: bool = False) -> None:
        temp_path = self._hadoop("Path")(
            self._path.getParent(), f".draft-{uuid4().hex}"
        )
        rename_enum = self._hadoop("Options$Rename")
        rename_options = self._context._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
        stream = self._file_system.create(temp_path, False)
        try:
            try:
                for chunk in chunks:
                    stream.write(chunk)
            finally:
                stream.close()
            file_context = self._hadoop("FileContext").getFileContext(
                self._file_system.getUri(), self._settings
            )
            file_context.rename(temp_path, self._path, rename_options)
        except Exception:
            self._file_system.delete(temp_path, False)
            raise


class ManagedFolder(SharedPath):
    """A uniquely named directory that this object creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._file_system.mkdirs(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)

    def take_place_of(self, uri: str) -> None:
        """Move this directory to `uri`.

        Any existing directory is archived under a sibling `_superseded` directory, and restored if the move fails.
        """
        target = self._hadoop("Path")(uri)
        if not self._file_system.exists(target):
            self._move(self._path, target)
            return
        suffix = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        archive_path = self._hadoop("Path")(
            target.getParent(), f"_superseded/{target.getName()}-{suffix}"
        )
        self._file_system.mkdirs(archive_path.getParent())
        self._move(target, archive_path)
        try:
            self._move(self._path, target)
        except BaseException:
            self._move(archive_path, target)
            raise

    def _move(self, source, target) -> None:
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"could not move {source} to {target}")
