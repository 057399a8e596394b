"""Hadoop file system helpers and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folders_containing(
    spark: SparkSession, parent: str, file_name: str
) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain ``file_name``."""
    fs, pattern = _resolve_hadoop_path(spark, f"{parent}/*/{file_name}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or ()
    )


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_at_once(rows: DataFrame, path: str) -> None:
    """Write a new Parquet directory by staging and renaming it, so that a stream never sees a partial write."""
    parent, _, name = path.rpartition("/")
    staging_path = f"{parent}/_{name}"
    rows.write.parquet(staging_path)
    fs, source = _resolve_hadoop_path(rows.sparkSession, staging_path)
    if not fs.rename(source, _resolve_hadoop_path(rows.sparkSession, path)[1]):
        raise OSError(f"Could not move {staging_path} to {path}")


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="volute-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    path = f"{_get_checkpoint_root(spark).rstrip('/')}/volute-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, to truncate lineage and survive executor loss."""
    spark = rows.sparkSession
    scratch_dir = create_scratch_folder(spark)
    if cleanup := _cleanup.get():
        fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
        cleanup.callback(fs.cancelDeleteOnExit, hadoop_path)
        cleanup.callback(fs.delete, hadoop_path, True)
    # Scratch tables are read repeatedly, so cap the dictionary size to fit twenty dictionaries in the CPU cache.
    rows.write.option("parquet.dictionary.page.size", 65_536).parquet(
        f"{scratch_dir}/rows"
    )
    return spark.read.schema(rows.schema).parquet(f"{scratch_dir}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created inside the block. Also works as a decorator."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield
