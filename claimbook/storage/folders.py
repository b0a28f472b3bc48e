"""Hadoop file system access, checkpointing and shared scratch storage."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from claimbook.session import default_settings

# Maximum number of files a task writes concurrently. It buffers one row group per file.
MAX_OPEN_FILES = 16
ROW_GROUP_BYTES = 16 << 20


class Location:
    """A local, HDFS or object store path, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file with ``text``. The file must not already exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.pending")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="claimbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory shared by all executors."""
    return f"{_get_checkpoint_dir(spark)}/claimbook/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpoint(df.observe(observation, *metric_columns)), observation.get


def checkpoint_as_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``df`` as Parquet to enable column pruning and size estimates for joins.

    The files are removed when the application ends.
    """
    return Scratch(df.sparkSession, purpose).table(df)


class Scratch:
    """A temporary folder for intermediate tables in shared scratch storage.

    It is removed when its ``with`` block exits, or otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = Location(spark, scratch_folder(spark, purpose))
        self._folder.make_folder()
        self._folder._files.deleteOnExit(self._folder._path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder._files.delete(self._folder._path, True)
        self._folder._files.cancelDeleteOnExit(self._folder._path)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, so that it survives executor loss."""
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def split_table(self, df: DataFrame, partition_column: str) -> DataFrame:
        """Like ``table``, but partitioned by a low-cardinality column to allow partition pruning.

        Uses concurrent output writers so that a task doesn't have to buffer and sort its output.
        """
        spark = df.sparkSession
        path = f"{self._folder.path}/{uuid.uuid4().hex}"
        with default_settings(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES)}
        ):
            df.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
                partition_column
            ).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)
