"""Checkpointing for resumable jobs."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tillroll import files
from tillroll.operators.bounded import create_small_dataframe
from tillroll.workspace import write_table

log = logging.getLogger(__name__)


def run_key(*key_parts: object) -> str:
    """Hash a run's input and settings into a folder name, so that other runs' checkpoints aren't reused."""
    return "run-" + hashlib.sha256(repr(key_parts).encode()).hexdigest()[:16]


def content_digest(df: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent hash of ``df``, whose rows must be distinct."""
    return tuple(df.agg(count("*"), bit_xor(xxhash64(*df.columns))).first())


def listing_digest(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a digest of the paths, sizes and modification times of the files under ``path``, without opening them."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return content_digest(listing.select("path", "length", "modificationTime"))


def bind_folder_to_run(spark: SparkSession, folder: str, *key_parts: object) -> None:
    """Record the input and settings that ``folder`` is built from; raise ``ValueError`` if it was built from others."""
    markers_dir = files.join(folder, "_built_from")
    run_marker = files.join(markers_dir, run_key(*key_parts))
    if files.exists(spark, markers_dir) and not files.exists(spark, run_marker):
        raise ValueError(
            f"{folder} was built from other input or settings; choose another output folder."
        )
    files.make_folder(spark, run_marker)


def run_stage(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> str:
    """Call ``write_fn`` on ``folder`` unless a previous run completed the stage, and return the folder.

    A stage is marked complete only after ``write_fn`` returns, so a partially written stage is rerun.
    ``write_fn`` must therefore overwrite any existing output.
    """
    if files.is_write_complete(spark, folder):
        log.info("Reusing %s", folder)
    else:
        write_fn(folder)
        files.mark_write_complete(spark, folder)
    return folder


@dataclass(frozen=True)
class AppendLog:
    """A Parquet table that is appended to in numbered partitions, ``<column>=<number>``.

    Readers see only committed partitions, and writing the same number again overwrites that partition.
    Retrying an interrupted write therefore neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str
    column: str
    schema: str

    def numbers(self) -> list[int]:
        """Return the ids of the committed partitions in ascending order."""
        return files.list_completed_partitions(self.spark, self.path, self.column)

    def write(
        self, partition_id: int, df: DataFrame, folder_per: Sequence[str] = ()
    ) -> None:
        """Write and commit ``df`` as partition ``partition_id``, optionally subpartitioned by ``folder_per``."""
        write_table(df, self._entry(partition_id), folder_per)
        files.mark_write_complete(self.spark, self._entry(partition_id))

    def read(self, partition_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given partitions, by default all committed ones, with the partition id in ``column``."""
        paths = [
            self._entry(partition_id)
            for partition_id in (
                self.numbers() if partition_ids is None else partition_ids
            )
        ]
        schema = f"{self.schema}, {self.column} int"
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def _entry(self, partition_id: int) -> str:
        return files.join(self.path, f"{self.column}={partition_id}")
