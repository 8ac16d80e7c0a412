"""Test that table writes are atomic and scratch data is written to shared storage."""

from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.plans.build import unique_key_validator
from tallyhouse.session import run_concurrently
from tallyhouse.sources import table as tables
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from tallyhouse.sources.table import ValidationError, Table
from tests.compare import to_multiset
from tests.samples import frame

SCHEMA = "id int, name string"


@pytest.fixture
def table(warehouse):
    return warehouse.table("silver.things")


def test_reading_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(frame(spark, [(1, "old")], SCHEMA))
    snapshot_df = table.read()
    table.replace(frame(spark, [(2, "new")], SCHEMA))
    assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
        Counter([(1, "old")]),
        Counter([(2, "new")]),
    )
    assert len(table.superseded_folders()) == 1


def test_rejected_or_failed_write_leaves_table_unchanged(spark, table):
    original_rows = [(1, "a"), (None, "b"), (None, "c")]
    table.replace(
        frame(spark, original_rows, SCHEMA), validate=unique_key_validator("id")
    )
    with pytest.raises(ValidationError) as exc_info:
        table.replace(
            frame(spark, [(2, "a"), (2, "a")], SCHEMA),
            validate=unique_key_validator("id"),
        )
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr(
                "if(id = 99, raise_error('made-up failure'), id) AS id"
            )
        )
    assert exc_info.value.problems == 1
    assert to_multiset(table.read()) == Counter(original_rows)


def test_batch_append_is_idempotent(spark, table):
    for batch_number in (0, 1, 0, 2, 3, 4, 4, 5, 6):
        table.append(
            frame(spark, [(batch_number, "x")], SCHEMA), f"batch-{batch_number}"
        )
    assert to_multiset(table.read().select("id")) == Counter((n,) for n in range(7))
    assert to_multiset(table.read_batches(["batch-3"])) == Counter([(3, "x")])
    assert table.version().number == 7


def test_only_latest_batch_id_is_tracked_per_stream(spark, table):
    for batch_id in ("load", "one#0", "two#0", "one#1", "one#1"):
        table.append(frame(spark, [(1, batch_id)], SCHEMA), batch_id)
    assert table.batches() == {"load", "two#0", "one#1"}
    assert table.read().count() == 4


def test_compaction_bounds_path_count_and_preserves_incremental_reads(
    spark, table, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    for batch_number in range(14):
        table.append(
            frame(spark, [(batch_number, "x")], SCHEMA), table.next_batch("load")
        )
        assert len(table.version().paths) <= 4
    assert table.batches() == {"load#13"} and len(table.compact().paths) == 1
    assert to_multiset(table.read()) == Counter((n, "x") for n in range(14))
    assert to_multiset(table.read_after("load", ["load#2", "other#9"])) == Counter(
        (n, "x") for n in range(3, 14)
    )


def test_concurrent_writer_cannot_overwrite_earlier_commit(spark, table):
    def commit_competing_write(_):
        table.append(frame(spark, [(1, "first")], SCHEMA), "first")

    with pytest.raises(FileExistsError):
        table.append(
            frame(spark, [(2, "second")], SCHEMA),
            "second",
            validate=commit_competing_write,
        )
    assert to_multiset(table.read()) == Counter([(1, "first")])


def test_upsert_rewrites_only_files_with_matching_keys(spark, table):
    table.append(frame(spark, [(1, "a"), (2, "b")], SCHEMA).coalesce(1), "untouched")
    table.append(frame(spark, [(3, "c"), (None, "d")], SCHEMA).coalesce(1), "touched")
    table.upsert(frame(spark, [(None, "D"), (5, "E")], SCHEMA), ["id"], ["change"])
    table.upsert(frame(spark, [(5, "replayed")], SCHEMA), ["id"], ["change"])
    assert to_multiset(table.read()) == Counter(
        [(1, "a"), (2, "b"), (3, "c"), (None, "D"), (5, "E")]
    )
    assert set(table.read_batches(["untouched"]).inputFiles()) < set(
        table.read().inputFiles()
    )


def test_hidden_partitioning_is_preserved_after_replace(spark, table):
    table.replace(frame(spark, [(1, "a")], SCHEMA), partition_by={"parity": "id % 2"})
    table.replace(frame(spark, [(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    table.append(frame(spark, [(3, "d")], SCHEMA), "more")
    table.upsert(frame(spark, [(1, "A")], SCHEMA), ["id"], ["change"])
    assert table.read().count() == 4
    assert to_multiset(table.read(partitions=F.col("parity") == 1)) == Counter(
        [(1, "A"), (3, "d")]
    )


def test_table_is_readable_after_move(spark, tmp_path):
    table = Table(spark, str(tmp_path / "here"))
    table.replace(frame(spark, [(1, "a"), (2, "b"), (3, "c")], SCHEMA).repartition(3))
    table.upsert(frame(spark, [(2, "B")], SCHEMA), ["id"], ["change"])
    (tmp_path / "here").rename(tmp_path / "there")
    assert to_multiset(Table(spark, str(tmp_path / "there")).read()) == Counter(
        [(1, "a"), (2, "B"), (3, "c")]
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_materialized_within_it(spark):
    def write_scratch_file():
        return SharedPath(spark, materialize(spark.range(1)).inputFiles()[0])

    outer_file = write_scratch_file()
    with scratch_scope(spark) as retain:
        scoped_file, (thread_file,) = write_scratch_file(), run_concurrently(
            spark, [write_scratch_file]
        )
        retained_df = retain(materialize(spark.range(3)))
    assert retained_df.count() == 3
    assert [
        file.exists()
        for file in (outer_file, scoped_file, thread_file, write_scratch_file())
    ] == [True, False, False, True]


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_coalesces_small_partitions(spark, as_if_large, configure):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", str(8 * cores))
    materialized_df = materialize(
        spark.range(20_000).select(F.col("id") % 10_000).distinct()
    )
    assert (
        len(materialized_df.inputFiles()) <= cores and materialized_df.count() == 10_000
    )
