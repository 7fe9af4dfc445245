"""Manage directories on the shared file system so intermediate results survive executor loss."""

import itertools
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for ``DataFrame.checkpoint``.

    Only a session that runs on one machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="petrichor-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job under the shared root."""
    return output_dir or f"{shared_root(spark)}/{job_name}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory under the shared root that is deleted when the application exits."""
    folder = f"{shared_root(spark)}/scratch-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a ``scratch_folder`` and delete it when the context exits."""
    folder = scratch_folder(spark)
    try:
        yield folder
    finally:
        file_system, path = _resolve_hadoop_path(spark, folder)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local path of a shared directory, or None if its URI scheme is not ``file``."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, so it is computed once and scans can be pruned."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession))


@contextmanager
def temporary(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as Parquet and delete the files when the context exits."""
    with temporary_folder(df.sparkSession) as folder:
        yield _write_and_read_back(df, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` on the executors until the context exits; lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class RollingCache:
    """Caches the state of an iterative job as the RDD ``rows`` until closed.

    The state is also checkpointed every ``checkpoint_every`` iterations, which bounds recomputation
    after executor loss. Only the latest state and the latest checkpoint are retained.
    """

    def __init__(self, spark: SparkSession, checkpoint_every: int = 10) -> None:
        shared_root(spark)
        self.spark = spark
        self.rows: RDD | None = None
        self._turns = itertools.cycle(range(checkpoint_every))
        self._checkpoint: str | None = None

    def keep(self, rdd: RDD) -> None:
        """Compute and cache the next state, which may be derived from the current one."""
        rdd = rdd.mapPartitions(iter).persist(StorageLevel.MEMORY_AND_DISK)
        if next(self._turns) == 0:
            rdd.checkpoint()
        previous_rdd, self.rows = self.rows, rdd
        try:
            rdd.count()
        finally:
            if previous_rdd is not None:
                previous_rdd.unpersist()
        if rdd.isCheckpointed():
            self._remove_checkpoint()
            self._checkpoint = rdd.getCheckpointFile()

    def close(self) -> None:
        """Unpersist the state and delete the last checkpoint."""
        if self.rows is not None:
            self.rows.unpersist()
        self._remove_checkpoint()

    def _remove_checkpoint(self) -> None:
        if self._checkpoint is not None:
            file_system, path = _resolve_hadoop_path(self.spark, self._checkpoint)
            file_system.delete(path, True)
            self._checkpoint = None


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local relation, which has size statistics and needs no Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, which resolves the same way on every node."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toUri().toASCIIString()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def list_generations(
    spark: SparkSession, folder: str, finished: bool = True
) -> list[int]:
    """List the ``generation=N`` subdirectory numbers in order; only complete ones if ``finished``."""
    paths = glob(spark, f"{folder}/generation=*" + ("/_SUCCESS" if finished else ""))
    return sorted(
        int(path.removesuffix("/_SUCCESS").rpartition("=")[2]) for path in paths
    )


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


@dataclass(frozen=True)
class PersistentCounter:
    """A monotonic counter. Each value is an empty marker file, so there are no partial writes."""

    spark: SparkSession
    folder: str

    def value(self) -> int | None:
        """Return the current value, or None if the counter was never set."""
        files = glob(self.spark, f"{self.folder}/[0-9]*")
        return max((int(file.rpartition("/")[2]) for file in files), default=None)

    def advance_to(self, value: int) -> None:
        """Advance the counter to ``value``, unless it is already higher."""
        create_marker(self.spark, f"{self.folder}/{value}")

    def increment(self) -> int:
        """Increment the counter and return the new value, starting at 1."""
        self.advance_to(value := (self.value() or 0) + 1)
        return value


def _write_and_read_back(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
