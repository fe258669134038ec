"""Directory-based Parquet tables with an explicit schema."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import nullcontext
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from fleetlake.functions import ColumnOrName, as_column
from fleetlake.session import cached
from fleetlake.sources.folders import Folder
from fleetlake.sources.swap import (
    TableTransaction,
    recover_pending_commits,
    read_table_metadata,
)
from fleetlake.sources.workspace import new_scratch_path

# A partition is identified by its value as a string, such as "2025-03-17"; None is the null partition.
Partition = str | None

NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"

_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class Table:
    """A Parquet table with at most one partition column and one writer at a time.

    A table that was never written reads as empty. Writes return the number of rows written unless noted otherwise.
    They are staged and then committed, so a write may read the table it replaces, and a failure leaves the table
    unchanged. Writes that share a transaction (``swap``) are committed together.

    ``compact`` rebalances rows by partition before writing, splitting large partitions and coalescing
    small ones. Use it for shuffled data, where every task would otherwise write a small file to
    every partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        compact: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema.toNullable()
        )
        self.partition_by = partition_by
        self.compact = compact

    @classmethod
    def scratch(
        cls, df: DataFrame, label: str, partition_by: str | None = None
    ) -> Table:
        """Write ``df`` to a new table in the shared scratch directory."""
        table = cls(
            df.sparkSession,
            new_scratch_path(df.sparkSession, label),
            df.schema,
            partition_by,
        )
        df.write.partitionBy([partition_by] if partition_by else []).parquet(table.path)
        return table

    @cached_property
    def folder(self) -> Folder:
        """The table's root directory."""
        return Folder(self.spark, self.path)

    def partitions(self) -> list[Partition]:
        """Return the existing partitions, listing only the root directory."""
        return [
            self._partition_of(name)
            for name in self.folder.names()
            if name.startswith(f"{self.partition_by}=")
        ]

    def versions(self) -> dict[Partition, str]:
        """Return a version token for each partition that changes whenever the partition is written.

        Writes record versions in the table metadata. Files are listed only for partitions created externally.
        """
        saved_versions = read_table_metadata(self.folder).get("versions", {})
        partition_dirs = {name: self._folder_of(name) for name in self.partitions()}
        return {
            name: saved_versions.get(dir_name)
            or uuid.uuid5(
                uuid.NAMESPACE_URL, "/".join((self.folder / dir_name).names())
            ).hex
            for name, dir_name in partition_dirs.items()
        }

    def file_sizes(self, partition: Partition) -> dict[str, int]:
        """Return the size in bytes of each data file in an existing partition, keyed by table-relative path."""
        dir_name = self._folder_of(partition)
        return {
            f"{dir_name}/{name}": size
            for name, size in (self.folder / dir_name).sizes().items()
            if _is_data_entry(name)
        }

    def _folder_of(self, partition: Partition) -> str:
        return f"{self.partition_by}={partition or NULL_PARTITION_FOLDER}"

    def _partition_of(self, dir_name: str) -> Partition:
        value = dir_name.partition("=")[2]
        return None if value == NULL_PARTITION_FOLDER else value

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the files of other partitions."""
        if partitions is None:
            return self.read_files([""] if self.folder.exists() else [])
        return self.read_files(
            map(self._folder_of, set(partitions).intersection(self.partitions()))
        )

    def read_files(self, relative_paths: Iterable[str]) -> DataFrame:
        """Read the given files or directories, with paths relative to the table root."""
        paths = sorted(
            f"{self.path}/{relative_path}" for relative_path in relative_paths
        )
        if not paths:
            return create_single_partition_df(self.spark, [], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).to(self.schema)

    def swap(self) -> TableTransaction:
        """Create a transaction that can be shared with other tables in the same parent directory."""
        return TableTransaction(self.folder.parent)

    def recover(self) -> None:
        """Complete any interrupted commit. A writer should call this before reading the table."""
        recover_pending_commits(self.folder)

    def append(self, df: DataFrame, swap: TableTransaction | None = None) -> int:
        """Append ``df`` as new files."""
        return self.replace_files([], df, swap=swap)

    def overwrite(self, df: DataFrame, swap: TableTransaction | None = None) -> int:
        """Overwrite the whole table."""
        return self._write(df, lambda existing, _staged: existing, swap)

    def replace_partitions(
        self,
        partitions: Iterable[Partition] | None,
        df: DataFrame,
        swap: TableTransaction | None = None,
    ) -> int:
        """Overwrite ``partitions``, even if they end up empty, and any others present in ``df``. None means all."""
        if partitions is None:
            return self.overwrite(df, swap)
        requested_dirs = set(map(self._folder_of, partitions))
        return self._write(
            df, lambda existing, staged: existing & (staged | requested_dirs), swap
        )

    def replace_changed(
        self, df: DataFrame, partitions: Iterable[Partition] | None = None
    ) -> list[Partition]:
        """Compare ``df`` with ``partitions`` (default: all), then overwrite and return the partitions that differ."""
        self.recover()
        with cached(self._conformed(df)) as df:
            signed_df = df.withColumn("_sign", F.lit(1)).unionByName(
                self.read(partitions).withColumn("_sign", F.lit(-1))
            )
            diff_df = (
                signed_df.groupBy(self.schema.names)
                .agg(F.sum("_sign").alias("_sign"))
                .filter("_sign != 0")
            )
            changed = collect_partition_values(diff_df, self.partition_by)
            if changed:
                self.replace_partitions(
                    changed, df.filter(in_partitions(self.partition_by, changed))
                )
        return changed

    def replace_files(
        self,
        files: Iterable[str],
        df: DataFrame,
        unchanged_df: DataFrame | None = None,
        swap: TableTransaction | None = None,
    ) -> int:
        """Replace ``files`` (relative to the table root) with ``df``, leaving all other files untouched.

        ``unchanged_df`` holds rows read from those files, which are written back without rebalancing.
        """
        return self._write(
            df, lambda _existing, _staged: set(files), swap, unchanged_df
        )

    def rearrange(
        self,
        partition: Partition,
        files: Sequence[str],
        max_files: int,
        sort_columns: Sequence[str],
    ) -> None:
        """Compact ``files`` into at most ``max_files`` files, range-partitioned and sorted by ``sort_columns``.

        The partition's rows and recorded version do not change.
        """
        dir_name = self._folder_of(partition)
        df = self.read_files(files).drop(self.partition_by)
        with self.swap() as txn:
            staging_dir = txn.staging(self.folder) / dir_name
            writer = (
                df.repartitionByRange(max_files, *sort_columns)
                .sortWithinPartitions(*sort_columns)
                .write
            )
            writer.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(staging_dir.path)
            txn.exchange(
                self.folder,
                files,
                [
                    f"{dir_name}/{name}"
                    for name in sorted(_list_data_entries(staging_dir))
                ],
            )

    def publish(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table and read it back."""
        self.overwrite(df)
        return self.read()

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.schema.names).to(self.schema)

    def _write(
        self,
        df: DataFrame,
        get_replaced_paths: Callable[[set[str], set[str]], set[str]],
        swap: TableTransaction | None,
        unchanged_df: DataFrame | None = None,
    ) -> int:
        """Write ``df``. ``get_replaced_paths`` selects the paths to remove, given the existing and staged entries."""
        partition_by = [self.partition_by] if self.partition_by else []
        df = self._conformed(df)
        if self.compact:
            df = df.hint("rebalance", *partition_by)
        if unchanged_df is not None:
            df = df.unionByName(unchanged_df)

        with nullcontext(swap) if swap else self.swap() as txn:
            staging_dir = txn.staging(self.folder)
            observation = Observation()
            writer = df.observe(
                observation, F.count("*").alias("rows")
            ).write.partitionBy(partition_by)
            writer.options(**_NO_SUCCESS_FILE_OPTIONS).parquet(staging_dir.path)
            existing = _list_data_entries(self.folder)
            staged = _list_data_entries(staging_dir)
            old_paths = get_replaced_paths(existing, staged)
            append_dirs = staged & existing - old_paths
            append_files = {
                f"{dir_name}/{name}"
                for dir_name in append_dirs
                for name in _list_data_entries(staging_dir / dir_name)
            }
            txn.exchange(
                self.folder,
                sorted(old_paths),
                sorted(staged - append_dirs | append_files),
            )
            if partition_by and (
                affected_dirs := staged | {path.partition("/")[0] for path in old_paths}
            ):
                versions = read_table_metadata(self.folder).get("versions", {})
                txn.note(
                    self.folder,
                    versions=versions
                    | dict.fromkeys(affected_dirs, uuid.uuid4().hex[:12]),
                )
        return observation.get["rows"]


def _is_data_entry(name: str) -> bool:
    return not name.startswith(("_", "."))


def _list_data_entries(folder: Folder) -> set[str]:
    return set(filter(_is_data_entry, folder.names()))


def in_partitions(column: ColumnOrName, partitions: Sequence[Partition]) -> Column:
    """Return a predicate that checks whether a date-like column is in ``partitions``. It never evaluates to null."""
    value = F.coalesce(as_column(column).cast("string"), F.lit(NULL_PARTITION_FOLDER))
    return value.isin([name or NULL_PARTITION_FOLDER for name in partitions])


def collect_partition_values(df: DataFrame, column: ColumnOrName) -> list[Partition]:
    """Collect the distinct values of a date-like column as sorted strings, with null first."""
    values_df = (
        df.select(as_column(column).alias("value"))
        .distinct()
        .select(F.col("value").cast("string"))
    )
    return sorted(
        (row.value for row in values_df.collect()), key=lambda value: value or ""
    )


def create_single_partition_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows so they are written atomically as one file."""
    parsed_rows = F.from_json(
        F.lit(json.dumps(rows, default=str)), ArrayType(schema), {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed_rows))
