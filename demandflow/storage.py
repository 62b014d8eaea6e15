"""Utilities for the cluster's shared storage, built on Spark's Hadoop FileSystem client."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession

from demandflow.errors import ConfigError

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location for every reader."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, sorted by name."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def glob_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match by name, without fetching the other matches from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, such as a config file, without starting a Spark job."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


class OwnedPath:
    """A folder or file created by this process. The library never deletes any other path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._file_system, self._location = _get_fs_and_path(spark, path)
        if self._file_system.exists(self._location):
            raise FileExistsError(path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="demandflow-"))
    return sc.getCheckpointDir()


def _create_owned_scratch(spark: SparkSession) -> OwnedPath:
    folder = OwnedPath(
        spark, f"{_get_checkpoint_root(spark)}/demandflow-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    return folder


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under spark.checkpoint.dir that lasts until the application ends."""
    return _create_owned_scratch(spark).path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage so it is computed once and survives executor loss."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


class RollingMaterializer:
    """Materializes successive results, each read only by the next, and retains only the latest."""

    def __init__(self) -> None:
        self._latest: OwnedPath | None = None

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df`. On success, the previous result is deleted and cannot be read."""
        folder = _create_owned_scratch(df.sparkSession)
        materialized_df = _write_and_reload(df, folder.path)
        if self._latest:
            self._latest.remove()
        self._latest = folder
        return materialized_df
