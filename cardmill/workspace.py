"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cardmill-")
    if not active_dir or urlparse(checkpoint_dir).path.rstrip("/") not in active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `rows` and compute the given aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


@contextmanager
def temporary_table(
    spark: SparkSession, rows: DataFrame, *partition_by: str
) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary Parquet directory that is deleted when the context exits.

    Unlike a checkpoint, this supports column and partition pruning and gives Spark accurate size statistics.
    """
    temp_dir = new_temp_path(spark, "temporary")
    try:
        rows.write.parquet(temp_dir, partitionBy=list(partition_by))
        yield spark.read.schema(rows.schema).parquet(temp_dir)
    finally:
        file_system, path = resolve_hadoop_path(spark, temp_dir)
        file_system.delete(path, True)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def to_scala_seq(spark: SparkSession, array: Any) -> Any:
    """Wrap a JVM array as a Scala sequence so that it can be processed without a Py4J call per element."""
    return getattr(spark._jvm, "scala.collection.immutable.ArraySeq").unsafeWrapArray(
        array
    )


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, fetched in one Py4J call, or an empty list if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(path):
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    joined_paths = to_scala_seq(spark, paths).mkString("\0")
    return sorted(
        location.rpartition("/")[2] for location in joined_paths.split("\0") if location
    )


def create_marker_file(spark: SparkSession, location: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def map_concurrently(
    spark: SparkSession, items: Iterable[Item], job: Callable[[Item], Result]
) -> dict[Item, Result]:
    """Run one independent Spark job per item concurrently, so that small tables don't leave the cluster idle.

    All jobs run to completion before the first failure, if any, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given jobs using `map_concurrently` and return their results in argument order."""
    return list(map_concurrently(spark, jobs, lambda job: job()).values())
