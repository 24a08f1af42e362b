"""Manage intermediate results on shared storage so they survive executor loss.

All data is stored in a per-run folder under ``spark.checkpoint.dir``, which is deleted when the
application exits. The setting is optional only in local mode, which falls back to the system
temporary directory.
"""

import tempfile
from collections.abc import Callable, Hashable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

# Writer options that force a _SUCCESS marker even if markers are disabled on the cluster.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once, write it to Parquet, and return a DataFrame over the stored copy.

    This truncates the lineage and, unlike caching, gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = _make_unique_path(spark, "table")
    # The copy is read only a few times, so dictionary encoding costs more than it saves.
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def pin_plan(rows: DataFrame) -> DataFrame:
    """Pin the physical plan of ``rows`` so later reads reuse its input splits and shuffle output.

    Nothing is persisted, and Spark recomputes lost partitions. Each row incurs a conversion cost,
    so this is best suited to a small number of large rows.
    """
    spark = rows.sparkSession
    pinned_jdf = spark._jsparkSession.createDataFrame(
        rows._jdf.javaRDD(), rows._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def release(rows: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result, which must not be read again."""
    filesystem, hadoop_path = _get_fs_and_path(
        rows.sparkSession.sparkContext, _materialized_paths.pop(rows)
    )
    filesystem.delete(hadoop_path, True)


class ManagedFolders:
    """Registry of folders written by this run, keyed by label. Deletes only registered folders."""

    def __init__(self, spark: SparkSession):
        self._context = spark.sparkContext
        self._paths: dict[Hashable, str] = {}

    def add(self, label: Hashable, path: str) -> None:
        """Register a folder immediately after writing it."""
        self._paths[label] = path

    def remove(self, is_superseded: Callable[[Hashable], bool]) -> None:
        """Delete the folders whose label satisfies ``is_superseded``."""
        for label in list(filter(is_superseded, self._paths)):
            filesystem, hadoop_path = _get_fs_and_path(
                self._context, self._paths.pop(label)
            )
            filesystem.delete(hadoop_path, True)


def write_scratch_file(spark: SparkSession, suffix: str, contents: bytes) -> str:
    """Write a small temporary file scoped to this run and return its fully qualified path."""
    path = f"{_get_run_folder(spark.sparkContext, _get_shared_folder(spark))}/{uuid4().hex}{suffix}"
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    with closing(filesystem.create(hadoop_path)) as file:
        file.write(contents)
    return qualify_path(spark, path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new temporary path scoped to this run."""
    return output_dir.rstrip("/") if output_dir else _make_unique_path(spark, "output")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streams do not accumulate scratch files."""
    folder = _make_unique_path(spark, "scope")
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, folder)
    filesystem.mkdirs(hadoop_path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        filesystem.delete(hadoop_path, True)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the files and folders matching a glob on any file system that Spark can read."""
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, pattern)
    return [
        status.getPath().toString()
        for status in filesystem.globStatus(hadoop_path) or ()
    ]


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the _SUCCESS marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return filesystem.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in ``folder`` (empty if missing). Names must not contain commas."""
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, folder)
    if not filesystem.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM to avoid a Py4J call per entry.
    apache = spark.sparkContext._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(filesystem.listStatus(hadoop_path))
    listing = apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    names = listing.replace(filesystem.makeQualified(hadoop_path).toString(), "").split(
        ","
    )
    return [name.rpartition("/")[2] for name in names if name]


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent folders."""
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    filesystem.createNewFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute URI, including its file system scheme."""
    filesystem, hadoop_path = _get_fs_and_path(spark.sparkContext, path)
    return filesystem.makeQualified(hadoop_path).toString()


def _make_unique_path(spark: SparkSession, label: str) -> str:
    parent = _scope_folder.get() or _get_run_folder(
        spark.sparkContext, _get_shared_folder(spark)
    )
    return f"{parent}/{label}-{uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {_SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_run_folder(context: SparkContext, shared_folder: str) -> str:
    folder = f"{shared_folder}/tillwise-{uuid4().hex}"
    filesystem, hadoop_path = _get_fs_and_path(context, folder)
    filesystem.mkdirs(hadoop_path)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def _get_fs_and_path(context: SparkContext, path: str):
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path
