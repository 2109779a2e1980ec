"""Where jobs keep their files: under the shared folder named by ``spark.checkpoint.dir``.

Intermediate results are Parquet tables in that folder, so losing an executor never loses them.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll import files

log = logging.getLogger(__name__)

# A function that persists a DataFrame and returns it as read back from storage, like materialize.
PersistFn = Callable[[DataFrame], DataFrame]

# A step's shuffle files are no longer needed once its table is written, but by default Spark retains them until
# the next garbage collection.
_LOW_DISK_USAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local mode may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return ``output_dir`` if given, otherwise a unique folder path named after the job."""
    folder = output_dir or _unique_folder_path(spark, job_name)
    log.info("%s writes to %s", job_name, folder)
    return folder


def resolve_progress_folder(
    spark: SparkSession, name: str, output_dir: str | None
) -> str:
    """Return the path for results that later jobs can reuse, under ``output_dir`` or a per-application folder."""
    folder = output_dir or files.join(
        get_shared_folder(spark), "tillroll", spark.sparkContext.applicationId
    )
    return files.join(folder, name)


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager that creates an empty folder and deletes it on exit."""
    return files.temporary_folder(spark, _unique_folder_path(spark, "scratch"))


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when the application ends."""
    folder = _unique_folder_path(spark, "scratch")
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage. Downstream reads get column pruning and accurate size statistics."""
    return materialize_table(
        df, files.join(create_scratch_folder(df.sparkSession), "table")
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a :func:`materialize` variant for large intermediate tables, which are deleted on exit."""
    with temporary_folder(spark) as folder, _override_spark_conf(
        spark, _LOW_DISK_USAGE_SETTINGS
    ):
        yield lambda df: materialize_table(df, files.join(folder, uuid.uuid4().hex))


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of :func:`materialize` when the partitioning must be preserved."""
    sc = df.sparkSession.sparkContext
    folder = get_shared_folder(df.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize_table(
    df: DataFrame, path: str, folder_per: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` with :func:`write_table` and read it back."""
    write_table(df, path, folder_per)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, folder_per: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path`` as Parquet, partitioned by ``folder_per``, fully overwriting any existing table."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*folder_per).parquet(path)


def _unique_folder_path(spark: SparkSession, prefix: str) -> str:
    return files.join(
        get_shared_folder(spark), "tillroll", f"{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
