"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import coalesces_partitions, shuffle_partitions
from tallyhouse.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Stored as a Spark local property so that threads running concurrent actions inherit it.
_SCOPE_PROPERTY = "tallyhouse.scratch"
_INPUT_BYTES_PER_FILE = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return str(
        TemporaryFolder(spark, get_checkpoint_dir(spark), f"tallyhouse-{purpose}")
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete data materialized within the block on exit, so that long jobs do not accumulate scratch files.

    Yields a function that materializes a result for use after the block.
    """
    sc = spark.sparkContext
    outer_scope_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    scope_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "tallyhouse-scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, str(scope_dir))
    try:
        yield lambda df: _materialize(df, outer_scope_dir)
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope_dir)
        scope_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by writing it to Parquet and reading it back.

    Unlike a checkpoint, this allows downstream column pruning and gives the planner accurate
    size statistics.
    """
    return _materialize(
        df, df.sparkSession.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    )


def scanned_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`, in bytes."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def _materialize(df: DataFrame, scratch_dir: str | None) -> DataFrame:
    spark = df.sparkSession
    path = f"{scratch_dir or create_scratch_dir(spark, 'step')}/{uuid.uuid4().hex}"
    _limit_output_files(df).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _limit_output_files(df: DataFrame) -> DataFrame:
    """Repartition `df` when its input is small, to avoid writing a tiny file per shuffle partition.

    Opening and committing those files would cost several times the computation. AQE coalescing handles this if enabled.
    """
    spark = df.sparkSession
    if coalesces_partitions(spark):
        return df
    num_files = max(
        spark.sparkContext.defaultParallelism,
        scanned_bytes(df) // _INPUT_BYTES_PER_FILE,
    )
    return (
        df.repartition(num_files) if 4 * num_files <= shuffle_partitions(spark) else df
    )
