"""Utilities for working directories and atomic writes on the cluster's shared file system.

Writes are committed with a single rename, so the file system must support atomic directory renames.
Streaming checkpoints already have the same requirement.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


class Folder:
    """A path on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def is_on_disk(self) -> bool:
        """Return whether the path is on a local disk or mount rather than a store such as HDFS."""
        return self._files.getUri().getScheme() == "file"

    def qualified_path(self) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way for every reader."""
        return self._files.makeQualified(self._hadoop_path).toString()

    def uri(self):
        """Return the fully qualified path as a ``java.net.URI``."""
        return self._files.makeQualified(self._hadoop_path).toUri()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._hadoop_path)

    def modified_at(self) -> datetime:
        """Return the path's last modification time in UTC."""
        return datetime.fromtimestamp(
            self._files.getFileStatus(self._hadoop_path).getModificationTime() / 1000,
            UTC,
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self.exists() and not self._files.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def find(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths under this directory that match the glob ``pattern``."""
        matches = self._files.globStatus((self / pattern)._hadoop_path)
        if not matches:
            return []
        # Join the paths in the JVM: a long-running job creates too many entries to fetch individually over Py4J.
        jvm = self.spark._jvm
        paths = jvm.scala.Predef.genericWrapArray(
            jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
        ).mkString("\n")
        depth = pattern.count("/") + 1
        return sorted("/".join(path.split("/")[-depth:]) for path in paths.split("\n"))

    def read_text(self) -> str:
        """Read the file at this path as text. Intended for small files."""
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Atomically write a small text file to this path, which must not already exist."""
        staging_file = Folder(self.spark, f"{self.path}-{uuid.uuid4().hex}")
        with closing(self._files.create(staging_file._hadoop_path, False)) as stream:
            stream.write(text.encode())
        staging_file.rename(self)

    def rename(self, target: "Folder") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot rename {self.path} to {target.path}")


class WrittenFolder(Folder):
    """A directory created in this run by :func:`write_once` or :func:`materialize`. Only these can be deleted."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path, True)


_materialized: ContextVar[list[WrittenFolder]] = ContextVar("materialized")


@contextmanager
def releasing_materialized() -> Iterator[None]:
    """On exit, delete the output of any :func:`materialize` call or :class:`CheckpointChain` started in the block."""
    checkpoint_dirs = []
    token = _materialized.set(checkpoint_dirs)
    try:
        yield
    finally:
        _materialized.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            checkpoint_dir.remove()


def working_folder(spark: SparkSession, purpose: str) -> str:
    """Return a fresh path inside the shared folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder. A cluster must name one, since
    every executor has to reach it and it has to outlive any of them.
    """
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(
            "file://" + tempfile.mkdtemp(prefix="railwatch-")
        )
        shared_dir = spark.sparkContext.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet in the shared directory and return a DataFrame backed by those files.

    This truncates the lineage, so the result survives executor loss and is never recomputed.
    """
    spark = rows.sparkSession
    path = working_folder(spark, purpose)
    rows.write.parquet(path)
    _materialized.get([]).append(WrittenFolder(spark, path))
    return spark.read.schema(rows.schema).parquet(path)


def write_once(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> WrittenFolder | None:
    """Write ``rows`` to a new directory and return it, or return ``None`` if the path already exists.

    The write is atomic. An interrupted attempt leaves only a ``_staging`` directory,
    which Spark readers ignore.
    """
    target = Folder(rows.sparkSession, path)
    if target.exists():
        return None
    staging_name = f"_staging-{uuid.uuid4().hex}"
    staging_dir = Folder(
        rows.sparkSession, posixpath.join(posixpath.dirname(target.path), staging_name)
    )
    rows.write.partitionBy(*partition_by).format(file_format).save(staging_dir.path)
    staging_dir.rename(target)
    return WrittenFolder(rows.sparkSession, target.path)


class CheckpointChain:
    """Successive checkpoints in the shared directory, each derived from the previous one. Only the latest is kept."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._latest: WrittenFolder | None = None
        self._released_with = _materialized.get([])

    def advance(self, rows: DataFrame) -> DataFrame:
        """Eagerly checkpoint ``rows`` and return a DataFrame backed by the new checkpoint.

        The previous checkpoint, which ``rows`` may depend on, is deleted after the write.
        """
        spark = rows.sparkSession
        previous, self._latest = self._latest, write_once(
            rows, working_folder(spark, self._purpose)
        )
        self._released_with.append(self._latest)
        if previous is not None:
            previous.remove()
        return spark.read.schema(rows.schema).parquet(self._latest.path)
