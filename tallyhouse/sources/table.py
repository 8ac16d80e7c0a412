"""Atomic Parquet publishing: write to a new folder first, then point readers at it.

A plain overwrite removes the old table before the new one is complete, and a plain append duplicates
its rows when it is retried. Here every write goes to its own folder and is committed through
a small versioned manifest that lists the table's current data:

    <table>/data/write=<id>/part-*.parquet
    <table>/versions/<n>.json

Published data is never changed or removed, so a DataFrame is a snapshot of the table at read time.
A table supports one writer at a time. Columns whose names begin with `_` hold writer metadata and
are hidden from readers.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import unquote, urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import (
    prepare_dimension,
    estimate_size_bytes,
    null_safe_join_condition,
)
from tallyhouse.operators.partitioning import MAX_ROWS_PER_TASK, repartition_for_write
from tallyhouse.session import parquet_codec, with_small_splits
from tallyhouse.sources.files import SharedPath
from tallyhouse.sources.literal import empty_dataframe
from tallyhouse.sources.scratch import materialize

Transform = Callable[[DataFrame], DataFrame]
Validator = Callable[[DataFrame], None]

# Once a table spans this many folders, an append compacts the small ones first.
MAX_FOLDERS = 32
# Hidden column that identifies a contiguous range of rows within one source file.
WRITE_GROUP_COLUMN = "_stretch"

_WRITE_PREFIX = "write="


def schema_ddl(df: DataFrame) -> str:
    """Return the schema of `df` as a DDL string with all columns nullable."""
    return df.schema.toNullable().toDDL()


def last_batch_number(batches: Iterable[str], series: str) -> int:
    """Return the highest number among the batches named `series#number`, or -1 if there are none."""
    return max(
        (
            int(batch.partition("#")[2])
            for batch in batches
            if batch.startswith(f"{series}#")
        ),
        default=-1,
    )


class ValidationError(Exception):
    """Data failed validation and was not published; `problems` is the number of violations."""

    def __init__(self, problems: int, description: str):
        super().__init__(f"refused to publish because of {problems} {description}")
        self.problems = problems


def raise_on_violations(violations_df: DataFrame, description: str) -> None:
    """Raise `ValidationError` unless `violations_df` is empty."""
    violation_count = violations_df.count()
    if violation_count:
        raise ValidationError(violation_count, description)


@dataclass(frozen=True)
class TableVersion:
    """The manifest of one published table version. Version 0 means that the table does not exist yet.

    `partition_by` maps partition columns to their SQL expressions, and `sorted_by` lists the columns by which
    files are range-partitioned and sorted. `batches` maps each committed load or micro-batch to the folder
    that it wrote. For a series of batches, which are named `series#number`, only the latest is kept, as a
    high-water mark. `built_from` records the version of each table that a full build read, and the build's
    options.
    """

    number: int = 0
    schema: str = ""
    partition_by: dict[str, str] = field(default_factory=dict)
    paths: list[str] = field(default_factory=list)
    batches: dict[str, str] = field(default_factory=dict)
    built_from: dict[str, object] = field(default_factory=dict)
    sorted_by: list[str] = field(default_factory=list)


class Table:
    """A versioned Parquet table with atomic writes."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._data = f"{folder}/data"

    def version(self, number: int | None = None) -> TableVersion:
        """Return a version, by default the latest. Numbers have no gaps, so an exponential search finds it."""
        number, step = (0, 1) if number is None else (number, 0)
        while step:
            if self._version_file(number + step).exists():
                number, step = number + step, step * 2
            else:
                step //= 2
        return (
            TableVersion(**json.loads(self._version_file(number).read_text()))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self._version_file(1).exists()

    def batches(self) -> set[str]:
        """Return the names of the loads or micro-batches already committed to the table."""
        return set(self.version().batches)

    def next_batch(self, series: str) -> str:
        return f"{series}#{last_batch_number(self.batches(), series) + 1}"

    def read(
        self, partitions: Column | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the latest or a given `version`, optionally filtered by the `partitions` predicate."""
        snapshot = self.version(version)
        if not snapshot.number:
            raise FileNotFoundError(f"no table has been published at {self.folder}")
        return _drop_hidden_columns(self._scan(snapshot, snapshot.paths, partitions))

    def read_located(self) -> DataFrame:
        """Read all rows with their hidden columns and their data file path in `_file`."""
        version = self.version()
        file_path = (
            F.col("_metadata.file_path")
            if version.paths
            else F.lit(None).cast("string")
        )
        return self._scan(version, version.paths).withColumn("_file", file_path)

    def read_in_stretches(self) -> DataFrame:
        """Read all rows with `WRITE_GROUP_COLUMN`, which lets a partitioned write avoid shuffling most of them."""
        version = self.version()
        df = Table(with_small_splits(self.spark), self.folder)._scan(
            version, version.paths
        )
        group_id = F.xxhash64(
            "_metadata.file_path",
            F.floor(F.col("_metadata.row_index") / MAX_ROWS_PER_TASK),
        )
        return df.select(
            *_drop_hidden_columns(df).columns,
            (group_id if version.paths else F.lit(0)).alias(WRITE_GROUP_COLUMN),
        )

    def read_batches(self, batches: Iterable[str]) -> DataFrame:
        """Read only the rows appended by the given batches."""
        version = self.version()
        return _drop_hidden_columns(
            self._scan(version, sorted({version.batches[batch] for batch in batches}))
        )

    def read_after(self, series: str, batches: Iterable[str]) -> DataFrame:
        """Read the rows appended by `series` after its latest batch in `batches`. Older files are skipped."""
        version = self.version()
        if "_batch" not in version.schema:
            return _drop_hidden_columns(empty_dataframe(self.spark, version.schema))
        written_df = self._scan(
            version, [path for path in version.paths if path.startswith(_WRITE_PREFIX)]
        )
        return _drop_hidden_columns(
            written_df.filter(F.col("_batch") > last_batch_number(batches, series))
        )

    def create(self, schema: str, existing_data: str | None = None) -> None:
        """Create the table if it does not exist, either empty or referencing existing Parquet data in place."""
        if not self.exists():
            self._publish(
                TableVersion(),
                schema=schema,
                paths=[existing_data] if existing_data else [],
            )

    def replace(
        self,
        df: DataFrame,
        *,
        validate: Validator | None = None,
        partition_by: Mapping[str, str] | None = None,
        sorted_by: Sequence[str] = (),
        batches: Iterable[str] = (),
        built_from: Mapping[str, object] | None = None,
    ) -> None:
        """Overwrite the table with `df`. `validate` receives the written rows and may raise to abort the commit.

        The existing partitioning is kept unless `partition_by` is given. If the table is `sorted_by` its
        key, later changes to neighbouring keys touch few files.
        """
        current = self.version()
        partition_spec = (
            current.partition_by if partition_by is None else dict(partition_by)
        )
        base = TableVersion(
            current.number,
            "",
            partition_spec,
            built_from=dict(built_from or {}),
            sorted_by=list(sorted_by),
        )
        self._add(base, df, batches, validate)

    def append(
        self, df: DataFrame, batch: str, *, validate: Validator | None = None
    ) -> None:
        """Append `df` idempotently, skipping the write if `batch` is already committed.

        Columns that are not in the table schema are visible only to `validate`.
        """
        version = self.version()
        if batch in version.batches:
            return
        if len(version.paths) >= MAX_FOLDERS:
            version = self.compact(self._small_folders(version))
        schema = version.schema or schema_ddl(df)
        if "#" in batch:
            df = df.withColumn(
                "_batch", F.lit(int(batch.partition("#")[2])).cast("bigint")
            )
            schema += "" if "_batch" in schema else ", _batch bigint"
        self._add(dataclasses.replace(version, schema=schema), df, [batch], validate)

    def log(self, df: DataFrame, timestamp_column: str) -> DataFrame:
        """Append `df` with the current timestamp, and return the stored rows without the timestamp."""
        batch = self.next_batch("entry")
        self.append(df.withColumn(timestamp_column, F.current_timestamp()), batch)
        return self.read_batches([batch]).drop(timestamp_column)

    def compact(self, paths: Sequence[str] | None = None) -> TableVersion:
        """Compact the given `paths`, by default all, into one folder. Rows and their batches are unchanged."""
        version = self.version()
        paths_to_compact = version.paths if paths is None else paths
        if paths_to_compact:
            base = dataclasses.replace(
                version, paths=sorted(set(version.paths) - set(paths_to_compact))
            )
            self._add(base, self._scan(version, paths_to_compact).hint("rebalance"), [])
        return self.version()

    def rewrite(
        self, hits: DataFrame, transform: Transform, batches: Iterable[str]
    ) -> None:
        """Rewrite the files listed in the `_file` column of `hits` with `transform`, leaving other files unchanged.

        If `hits` is empty, no data is written and `batches` are only recorded as committed.
        """
        version = self.version()
        uris = [uri for (uri,) in hits.select("_file").distinct().collect()]
        affected_files = {self._relative(uri) for uri in uris if uri}
        if not uris:
            self._publish(
                version,
                batches=_latest_batch_per_series(
                    version.batches | dict.fromkeys(batches, "")
                ),
            )
            return
        # Only folders that contain a rewritten file need to be expanded into individual file paths.
        affected_paths = [
            path for path in version.paths if _may_contain_files(path, affected_files)
        ]
        files = {
            self._relative(uri)
            for uri in self._scan(version, affected_paths).inputFiles()
        }
        base = dataclasses.replace(
            version,
            paths=sorted(
                set(version.paths) - set(affected_paths) | files - affected_files
            ),
        )
        self._add(base, transform(self._scan(version, sorted(affected_files))), batches)

    def upsert(self, df: DataFrame, key: Sequence[str], batches: Iterable[str]) -> None:
        """Upsert `df`, which must have one row per key, using null-safe key matching.

        Unchanged rows do not trigger a write. This is a no-op if all of `batches` are already committed.
        """
        self.create(schema_ddl(df))
        if set(batches) <= self.batches():
            return
        join_condition = null_safe_join_condition("stored", "incoming", key)
        df = materialize(df)
        target_df = self.read_located().alias("stored")
        keys_df, join_strategy = prepare_dimension(df.select(*key))
        if join_strategy == "broadcast":
            # An outer join cannot broadcast its preserved side, so pre-filter to avoid shuffling the whole table.
            target_df = target_df.join(
                F.broadcast(keys_df.alias("incoming")), join_condition, "semi"
            )
        joined_df = df.alias("incoming").join(target_df, join_condition, "left")
        is_unchanged = F.isnotnull("_file") & null_safe_join_condition(
            "stored", "incoming", df.columns
        )
        changes_df = materialize(
            joined_df.filter(~is_unchanged).select("incoming.*", "_file")
        )
        incoming_df = changes_df.drop("_file").alias("incoming")

        def merge_changes(stored_df: DataFrame) -> DataFrame:
            return (
                stored_df.alias("stored")
                .join(incoming_df, join_condition, "anti")
                .unionByName(incoming_df)
            )

        self.rewrite(changes_df, merge_changes, batches)

    def superseded_folders(self, retained_version: int | None = None) -> list[str]:
        """List data folders referenced by neither the latest version nor `retained_version`, including in-progress writes."""
        versions = [self.version(number) for number in {None, retained_version}]
        referenced = {
            path.partition("/")[0] for version in versions for path in version.paths
        }
        folders = SharedPath(self.spark, self._data).glob(f"{_WRITE_PREFIX}*")
        return [
            folder for folder in folders if folder.rpartition("/")[2] not in referenced
        ]

    def _small_folders(self, version: TableVersion) -> list[str]:
        """Select the smallest folders to compact, stopping at one larger than all previous ones combined.

        This limits write amplification: each row is rewritten only a few times.
        """
        sizes, paths = zip(
            *sorted(
                (estimate_size_bytes(self._scan(version, [path])), path)
                for path in version.paths
            )
        )
        count = next(
            (i for i in range(2, len(sizes)) if sizes[i] > sum(sizes[:i])), len(sizes)
        )
        return list(paths[:count])

    def _add(
        self,
        base: TableVersion,
        df: DataFrame,
        batches: Iterable[str],
        validate: Validator | None = None,
    ) -> None:
        base = dataclasses.replace(
            base, schema=base.schema or schema_ddl(df.drop(WRITE_GROUP_COLUMN))
        )
        path = _WRITE_PREFIX + uuid.uuid4().hex
        if base.partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            partition_columns = {
                name: F.expr(sql) for name, sql in base.partition_by.items()
            }
            df = df.withColumns(partition_columns)
            has_write_group = WRITE_GROUP_COLUMN in df.columns
            df = (
                repartition_for_write(df, list(partition_columns), WRITE_GROUP_COLUMN)
                if has_write_group
                else df.hint("rebalance", *partition_columns)
            )
        elif base.sorted_by:
            # Salting with a hash of the whole row lets a hot key span several files.
            df = df.repartitionByRange(*base.sorted_by, F.xxhash64(*df.columns))
            df = df.sortWithinPartitions(*base.sorted_by)
        writer = df.write.option("compression", parquet_codec(self.spark))
        writer.partitionBy(*base.partition_by).parquet(f"{self._data}/{path}")
        if validate:
            validate(
                self._scan(dataclasses.replace(base, schema=schema_ddl(df)), [path])
            )
        self._publish(
            base,
            paths=[*base.paths, path],
            batches=_latest_batch_per_series(
                base.batches | dict.fromkeys(batches, path)
            ),
        )

    def _publish(self, base: TableVersion, **changes) -> None:
        version = dataclasses.replace(base, number=base.number + 1, **changes)
        self._version_file(version.number).publish_text(
            json.dumps(dataclasses.asdict(version))
        )

    def _scan(
        self,
        version: TableVersion,
        paths: Sequence[str],
        partitions: Column | None = None,
    ) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, version.schema)
        reader = self.spark.read.schema(version.schema)
        locations = [
            f"{self._data}/{path}" if path.startswith(_WRITE_PREFIX) else path
            for path in paths
        ]
        if not version.partition_by:
            return reader.parquet(*locations)
        df = reader.option("basePath", self._data).parquet(*locations)
        return (df if partitions is None else df.filter(partitions)).drop(
            "write", *version.partition_by
        )

    def _relative(self, uri: str) -> str:
        """Return a file's manifest path, relative to the data folder if inside it, so the warehouse can be moved."""
        path = unquote(urlparse(uri).path)
        return (
            path.removeprefix(self._own_prefix)
            if path.startswith(self._own_prefix)
            else unquote(uri)
        )

    @cached_property
    def _own_prefix(self) -> str:
        return SharedPath(self.spark, self._data).absolute() + "/"

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/versions/{number}.json")


def _drop_hidden_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[column for column in df.columns if column.startswith("_")])


def _latest_batch_per_series(batches: dict[str, str]) -> dict[str, str]:
    return {
        batch: batches[batch]
        for batch in {batch.partition("#")[0]: batch for batch in batches}.values()
    }


def _may_contain_files(path: str, files: set[str]) -> bool:
    return any(
        file.startswith(path) or not path.startswith(_WRITE_PREFIX) for file in files
    )
