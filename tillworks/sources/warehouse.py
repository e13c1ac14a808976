"""Warehouse tables stored as layered Parquet directories, with atomic overwrites and merges.

Data files are immutable. Each write goes to a new directory and becomes visible only once a small commit file
references it, so a job that fails at any point leaves the previous table version readable::

    <root>/<layer>/<table>/data/write_id=<random>[/period_start=2023-04-01][/key_bucket=5of16]/*.parquet
    <root>/<layer>/<table>/keys/write_id=<random>/*.parquet
    <root>/<layer>/<table>/commits/0000000007.json

A date-partitioned table has one partition per write and month, or per day if ``spark.tillworks.folderPeriod`` is
'day'. A bucketed table is further partitioned by key hash into ``spark.tillworks.keyBuckets`` buckets. A merge
rewrites only the affected partitions, and a point lookup on the bucket key lists files in only one bucket.
"""

import json
import zlib
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillworks.operators.frames import (
    with_columns,
    project,
    quoted,
    union_by_name,
    cast_decimals_to_double,
)
from tillworks.operators.joins import join_null_safe
from tillworks.operators.sieve import hash_expr, split_by_bloom_filter
from tillworks.sources.folders import Folder, TemporaryFolder
from tillworks.sources.scratch import (
    COMPRESSION,
    materialize,
    new_scratch_path,
    create_scratch_folder,
)
from tillworks.sources.sizes import is_large

WRITE_COLUMN = "write_id"
PERIOD_COLUMN = "period_start"
BUCKET_COLUMN = "key_bucket"
AUDIT_COLUMNS = ("load_time", "load_run")
RESERVED_COLUMNS = (WRITE_COLUMN, PERIOD_COLUMN, BUCKET_COLUMN, *AUDIT_COLUMNS)

# Struct column that holds any columns newly added to the source feed (schema evolution).
APPENDED = "appended"

PERIOD_OPTION = "spark.tillworks.folderPeriod"
BUCKETS_OPTION = "spark.tillworks.keyBuckets"

# Unless set explicitly, the bucket count scales with the session's shuffle partition count.
_SHUFFLE_PARTITIONS_PER_BUCKET = 200
_MAX_DEFAULT_BUCKETS = 256

_MAX_BUCKETS_WITHOUT_REPARTITION = 4

# Small Parquet pages let a lookup on the sort key skip nearly all of a file.
_LOOKUP_PAGE_ROWS = 500

_PERIOD_START_EXPRS = {"month": "trunc({}, 'MM')", "day": "{}"}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_FOLDER_HASH = "crc32(substring_index(substring_index(_metadata.file_path, '/data/', -1), '/part-', 1)) AS folder_hash"

# The first day of a month as an ISO date string, or None for rows with a null date.
Month = str | None


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a warehouse table and its storage layout.

    Attributes:
        columns: the published columns, in order.
        key: the primary key columns; empty if duplicates are allowed.
        dated_by: the date column or expression used to partition the table by period.
        bucketed_by: the string column hashed to split partitions into buckets.
        sorted_by: the sort order within files, which lets lookups skip row groups and pages.
        filtered_by: additional lookup columns, written with Bloom filters.
        internal: columns that are stored for other jobs but not published.
        extensible: whether to also store columns newly added to the source feed.
    """

    name: str
    layer: str
    columns: Sequence[str]
    key: Sequence[str] = ()
    dated_by: str | None = None
    bucketed_by: str | None = None
    sorted_by: Sequence[str] = ()
    filtered_by: Sequence[str] = ()
    internal: Sequence[str] = ()
    extensible: bool = False

    @property
    def folder(self) -> str:
        """The table's path relative to the warehouse root."""
        return f"{self.layer}/{self.name}"

    @property
    def levels(self) -> list[str]:
        """The partition columns within each write directory."""
        return [
            column
            for column, expr in (
                (PERIOD_COLUMN, self.dated_by),
                (BUCKET_COLUMN, self.bucketed_by),
            )
            if expr
        ]

    def conform(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the columns to store, followed by any extra expressions."""
        new_fields = (
            df.schema[APPENDED].dataType.names
            if self.extensible and APPENDED in df.columns
            else []
        )
        aliases = resolve_column_conflicts(
            new_fields, [*self.columns, *RESERVED_COLUMNS]
        )
        appended = (
            f"{APPENDED}.{quoted(src)} AS {quoted(dst)}"
            for src, dst in zip(new_fields, aliases, strict=True)
        )
        return df.selectExpr(*self.columns, *self.internal, *appended, *extra_exprs)

    def present(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        """Select the published columns and any extra expressions, casting decimal amounts to double."""
        return cast_decimals_to_double(df.selectExpr(*self.columns, *extra_exprs))


@dataclass(frozen=True)
class Commit:
    """A table snapshot: its partition directories, their merged schema and the optional ID of the run that wrote it."""

    version: int
    schema: StructType
    folders: Sequence[str]
    run: str | None

    def has_seen(self, series: str, run_number: int) -> bool:
        """Return whether this commit was written by run ``<series> <run_number>`` or a later run in that series."""
        last_series, _, last_number = (self.run or "").rpartition(" ")
        return (
            last_series == series
            and last_number.isdigit()
            and int(last_number) >= run_number
        )

    def folders_of(self, months: Collection[Month] | None) -> list[str]:
        """Return the partition directories for the given months, or all of them if ``months`` is None."""
        return [
            folder
            for folder in self.folders
            if months is None or month_of(folder) in months
        ]

    def folders_but(self, excluded: Collection[str]) -> list[str]:
        """Return all partition directories except the excluded ones."""
        return sorted(set(self.folders) - set(excluded))


def resolve_column_conflicts(
    names: Sequence[str], reserved: Collection[str]
) -> list[str]:
    """Lowercase the column names, prefixing reserved ones with ``feed_`` until they no longer conflict."""
    used = {*reserved, *map(str.lower, names)}
    resolved = []
    for name in map(str.lower, names):
        if name in reserved:
            while name in used:
                name = f"feed_{name}"
            used.add(name)
        resolved.append(name)
    return resolved


def parse_partition_values(folder: str) -> dict[str, str | None]:
    """Parse the write ID, period and bucket from a partition path."""
    pairs = (segment.split("=") for segment in folder.split("/"))
    return {
        column: None if value == _NULL_PARTITION else value for column, value in pairs
    }


def get_partition_period(folder: str) -> str | None:
    """Return a partition's period start as an ISO date string, or None if its rows have no date."""
    return parse_partition_values(folder).get(PERIOD_COLUMN)


def month_of(folder: str) -> Month:
    """Return the month that a partition belongs to."""
    period_start = get_partition_period(folder)
    return period_start and f"{period_start[:-2]}01"


class Warehouse:
    """Reads and writes the tables under a root directory. Each table supports concurrent readers but a single writer.

    The root defaults to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or new_scratch_path(spark))
        self.period = spark.conf.get(PERIOD_OPTION, "month")
        if self.period not in _PERIOD_START_EXPRS:
            raise ValueError(
                f"{PERIOD_OPTION} must be 'month' or 'day', not {self.period!r}"
            )
        auto_buckets = (
            int(spark.conf.get("spark.sql.shuffle.partitions"))
            // _SHUFFLE_PARTITIONS_PER_BUCKET
        )
        self.buckets = max(
            int(
                spark.conf.get(BUCKETS_OPTION, None)
                or min(auto_buckets, _MAX_DEFAULT_BUCKETS)
            ),
            1,
        )

    def data_path(self, table: Table) -> str:
        """Return the base path of a table's data files."""
        return self.root.path(f"{table.folder}/data")

    def head(self, table: Table) -> Commit | None:
        """Return a table's latest commit, or None if it has never been written."""
        commit_names = self.root.names(f"{table.folder}/commits")
        return self._state(table, commit_names[-1]) if commit_names else None

    def months(self, table: Table) -> set[Month]:
        """Return the months for which a table has data."""
        return set(map(month_of, self._existing(table).folders))

    def read(self, table: Table, months: Collection[Month] | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally limited to some months. Later writes don't affect the result."""
        head = self._existing(table)
        return self._scan(table, head.schema, head.folders_of(months))

    def read_between(
        self, table: Table, since: date = date.min, until: date = date.max
    ) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, pruning other partitions before file listing."""
        head = self._existing(table)
        period_starts = {
            folder: get_partition_period(folder) or "" for folder in head.folders
        }
        lower = since.isoformat()
        upper = until.isoformat()
        first_month = since.replace(day=1).isoformat()
        folders = [
            folder
            for folder, start in period_starts.items()
            if lower <= start <= upper or start == first_month
        ]
        in_range = f"{table.dated_by} BETWEEN DATE'{since}' AND DATE'{until}'"
        return self._scan(table, head.schema, folders).filter(in_range)

    def lookup(self, table: Table, column: str, *keys: str) -> DataFrame:
        """Look up a small set of keys in a column. If it is the bucket column, other buckets are pruned."""
        head = self._existing(table)
        folders = [
            folder
            for folder in head.folders
            if column != table.bucketed_by or _may_contain_keys(folder, keys)
        ]
        return self._scan(table, head.schema, folders).filter(col(column).isin(*keys))

    def read_matching(
        self, table: Table, keys_df: DataFrame, months: Collection[Month] | None = None
    ) -> DataFrame:
        """Read the rows that match ``keys_df`` on all its columns, pruning buckets that no key hashes to."""
        head = self._existing(table)
        folders = _prune_by_bucket(table, head.folders_of(months), keys_df)
        # Rebalancing the keys lets adaptive query execution split the partition of a skewed key.
        return join_null_safe(
            self._scan(table, head.schema, folders),
            keys_df.hint("rebalance"),
            keys_df.columns,
            "semi",
        )

    def append(self, table: Table, df: DataFrame, run_id: str | None = None) -> None:
        """Append rows without reading existing data. New columns are added to the table schema."""
        self.replace(table, df, run_id, months=())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        run_id: str | None = None,
        months: Collection[Month] | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given months, in which case all rows must fall within them."""
        head = self.head(table)
        df, retained_folders = _add_load_time(df), []
        if head and months is not None:
            df = _align_to_schema(df, head.schema)
            retained_folders = head.folders_but(head.folders_of(months))
        self._commit(
            table, head, df.schema, [*retained_folders, *self._write(table, df)], run_id
        )

    def upsert(self, table: Table, df: DataFrame, run_id: str | None = None) -> None:
        """Insert rows, replacing existing rows with the same key. New columns are added to the table schema.

        Only partitions that contain a replaced row are rewritten. Date-partitioned tables use a key index to
        avoid scanning the other partitions. A batch of entirely new keys therefore only adds files.
        """
        head = self.head(table)
        df = (
            _align_to_schema(_add_load_time(df), head.schema)
            if head
            else _add_load_time(df)
        )
        folders = self._write(table, df)
        if head:
            keys_df = self._scan(table, df.schema, folders).selectExpr(*table.key)
            with create_scratch_folder(self.spark) as scratch:
                affected, retained_df = self._withdraw(
                    table, head, keys_df, None, scratch
                )
                folders += head.folders_but(affected) + (
                    self._write(table, retained_df) if affected else []
                )
        if table.dated_by:
            self._index_keys(table, df.schema, folders)
        self._commit(table, head, df.schema, folders, run_id)

    def exchange(
        self,
        table: Table,
        delete_keys_df: DataFrame,
        df: DataFrame,
        run_id: str | None = None,
        months: Collection[Month] | None = None,
    ) -> None:
        """Atomically delete the rows that match ``delete_keys_df`` on all its columns and insert ``df``.

        If the rows to delete are known to fall within certain months, pass ``months`` to skip searching the rest.
        """
        head = self.head(table)
        if head is None:
            self.replace(table, df, run_id)
            return
        df = _align_to_schema(_add_load_time(df), head.schema)
        with create_scratch_folder(self.spark) as scratch:
            affected, retained_df = self._withdraw(
                table, head, delete_keys_df, months, scratch
            )
            new_folders = self._write(
                table, union_by_name([df, retained_df]) if affected else df
            )
        self._commit(
            table, head, df.schema, [*head.folders_but(affected), *new_folders], run_id
        )

    def superseded(self) -> list[str]:
        """List the directories referenced only by older commits, for cleanup by a retention policy.

        Uncommitted writes are excluded because they may still be in progress.
        """
        paths = []
        for table in (
            Table(name, layer, ())
            for layer in self.root.names(".")
            for name in self.root.names(layer)
        ):
            committed, active = set(), set()
            for name in self.root.names(f"{table.folder}/commits"):
                folders = self._state(table, name).folders
                active = {f"data/{folder}" for folder in folders} | {
                    f"keys/{write_dir}" for write_dir in _group_by_write_id(folders)
                }
                committed |= active
            unused = (
                f"{table.folder}/{folder}" for folder in sorted(committed - active)
            )
            paths += map(self.root.path, filter(self.root.exists, unused))
        return paths

    def _state(self, table: Table, commit_name: str) -> Commit:
        entry = json.loads(self.root.read_text(f"{table.folder}/commits/{commit_name}"))
        return Commit(
            entry["version"],
            StructType.fromJson(entry["schema"]),
            entry["folders"],
            entry["run"],
        )

    def _existing(self, table: Table) -> Commit:
        head = self.head(table)
        if head is None:
            raise FileNotFoundError(
                f"{table.layer}.{table.name} has not been written to {self.root.location}"
            )
        return head

    def _scan(
        self, table: Table, schema: StructType, folders: Sequence[str]
    ) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
                for field in schema
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.data_path(table)}/{folder}" for folder in folders)
        )

    def _withdraw(
        self,
        table: Table,
        head: Commit,
        keys_df: DataFrame,
        months: Collection[Month] | None,
        scratch: TemporaryFolder,
    ) -> tuple[list[str], DataFrame]:
        """Return the partitions that contain any of the keys, and their remaining rows once those keys are deleted.

        The search shuffles only key and path hashes; at worst, a collision causes an unnecessary partition rewrite.
        For large partitions, only candidate rows that pass a Bloom filter are shuffled for the anti join.
        """
        candidate_folders = _prune_by_bucket(table, head.folders_of(months), keys_df)
        if not candidate_folders:
            return [], self._scan(table, head.schema, [])
        if (
            months is None
            and table.dated_by
            and table.key
            and table.key[0] in keys_df.columns
        ):
            key_hash = _key_hash(head.schema, table.key[:1])
            index_paths = self._index_keys(table, head.schema, head.folders)
            index_df = self.spark.read.schema(
                "key_hash BIGINT, folder_hash BIGINT"
            ).parquet(*index_paths)
        else:
            key_hash = _key_hash(head.schema, keys_df.columns)
            index_df = project(
                self._scan(table, head.schema, candidate_folders),
                _FOLDER_HASH,
                key_hash=key_hash,
            )
        matches_df = materialize(
            index_df.join(project(keys_df, key_hash=key_hash), "key_hash", "semi"),
            scratch,
        )
        folder_hashes = {
            folder_hash
            for (folder_hash,) in matches_df.selectExpr("folder_hash")
            .distinct()
            .collect()
        }
        affected = [
            folder
            for folder in candidate_folders
            if zlib.crc32(folder.encode()) in folder_hashes
        ]
        existing_df = self._scan(table, head.schema, affected)
        if not is_large(existing_df):
            return affected, join_null_safe(
                existing_df, keys_df, keys_df.columns, "anti"
            )
        candidates_df, unmatched_df = split_by_bloom_filter(
            existing_df, key_hash, matches_df
        )
        matched_keys_df, _ = split_by_bloom_filter(keys_df, key_hash, matches_df)
        return affected, union_by_name(
            [
                unmatched_df,
                join_null_safe(candidates_df, matched_keys_df, keys_df.columns, "anti"),
            ]
        )

    def _index_keys(
        self, table: Table, schema: StructType, folders: Sequence[str]
    ) -> list[str]:
        """Return the key index paths for the given partitions, building any missing indexes.

        The index maps a hash of the first key column to a hash of its partition path, using about eight bytes per row.
        """
        paths = []
        for write_dir, write_folders in _group_by_write_id(folders).items():
            index_dir = f"{table.folder}/keys/{write_dir}"
            if not self.root.exists(index_dir):
                index_df = project(
                    self._scan(table, schema, write_folders),
                    _FOLDER_HASH,
                    key_hash=_key_hash(schema, table.key[:1]),
                )
                with self.root.creating(index_dir) as path:
                    index_df.write.parquet(path)
            paths.append(self.root.path(index_dir))
        return paths

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write a DataFrame in the table's storage layout and return the new partition directories."""
        partition_exprs = {
            PERIOD_COLUMN: _PERIOD_START_EXPRS[self.period].format(table.dated_by),
            BUCKET_COLUMN: _bucket_name(table, self.buckets),
        }
        df = with_columns(
            df, **{column: partition_exprs[column] for column in table.levels}
        )
        if sort_columns := [*table.levels, *table.sorted_by]:
            if self._needs_gathering(table, df):
                df = df.hint("rebalance", *(table.levels or sort_columns[:1]))
            df = df.sortWithinPartitions(*sort_columns)
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true"
            for column in table.filtered_by
        }
        options["compression"] = COMPRESSION
        if table.filtered_by:
            options["parquet.bloom.filter.adaptive.enabled"] = "true"
            options["parquet.page.row.count.limit"] = str(_LOOKUP_PAGE_ROWS)
        write_dir = f"{WRITE_COLUMN}=w{uuid4().hex}"
        df.write.options(**options).partitionBy(*table.levels).parquet(
            f"{self.data_path(table)}/{write_dir}"
        )
        return Folder(self.spark, self.data_path(table)).subfolders(
            write_dir, len(table.levels)
        )

    def _needs_gathering(self, table: Table, df: DataFrame) -> bool:
        """Return whether the data must be repartitioned before writing to avoid many small files per task.

        A large write with few partitions per month can skip the shuffle: each task already writes a sorted file
        of many pages to each partition.
        """
        num_buckets = self.buckets if table.bucketed_by else 1
        few_partitions = (
            table.dated_by
            and self.period == "month"
            and num_buckets <= _MAX_BUCKETS_WITHOUT_REPARTITION
        )
        return not (few_partitions and is_large(df))

    def _commit(
        self,
        table: Table,
        parent: Commit | None,
        schema: StructType,
        folders: Sequence[str],
        run_id: str | None,
    ) -> None:
        """Commit the version after ``parent``. Fails if a concurrent writer has already committed that version."""
        version = parent.version + 1 if parent else 1
        entry = {
            "version": version,
            "schema": schema.jsonValue(),
            "folders": list(folders),
            "run": run_id,
        }
        self.root.create_text(
            f"{table.folder}/commits/{version:010d}.json", json.dumps(entry)
        )


def _add_load_time(df: DataFrame) -> DataFrame:
    return with_columns(df, load_time="current_timestamp()")


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast and order columns to match the schema, filling missing columns with null and placing new ones last."""
    cast_exprs = (
        f"CAST({quoted(field.name) if field.name in df.columns else 'NULL'} "
        f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in schema
    )
    return df.selectExpr(
        *cast_exprs, *(quoted(name) for name in df.columns if name not in schema.names)
    )


def _key_hash(schema: StructType, columns: Sequence[str]) -> str:
    return hash_expr(
        [
            f"CAST({column} AS {schema[column].dataType.simpleString()})"
            for column in columns
        ]
    )


def _group_by_write_id(folders: Sequence[str]) -> dict[str, list[str]]:
    folders_by_write = {}
    for folder in folders:
        folders_by_write.setdefault(folder.partition("/")[0], []).append(folder)
    return folders_by_write


def _bucket_name(table: Table, num_buckets: int) -> str:
    return f"concat(coalesce(crc32({table.bucketed_by}), 0) % {num_buckets}, 'of{num_buckets}')"


def _get_partition_bucket(folder: str) -> str:
    """Return a partition's bucket name. One written before bucketing may contain any key, so it counts as '0of1'."""
    return parse_partition_values(folder).get(BUCKET_COLUMN, "0of1")


def _prune_by_bucket(table: Table, folders: list[str], keys_df: DataFrame) -> list[str]:
    """Keep only the partitions whose bucket may contain one of the keys. Bucket counts can differ between writes."""
    if table.bucketed_by not in keys_df.columns:
        return folders
    bucket_by_folder = {folder: _get_partition_bucket(folder) for folder in folders}
    bucket_counts = {int(name.partition("of")[2]) for name in bucket_by_folder.values()}
    if bucket_counts <= {1}:
        return folders
    bucket_exprs = ", ".join(
        _bucket_name(table, num_buckets) for num_buckets in bucket_counts
    )
    key_buckets = {
        name
        for (name,) in keys_df.selectExpr(f"explode(array({bucket_exprs}))")
        .distinct()
        .collect()
    }
    return [folder for folder in folders if bucket_by_folder[folder] in key_buckets]


def _may_contain_keys(folder: str, keys: Collection[str]) -> bool:
    bucket, num_buckets = map(int, _get_partition_bucket(folder).split("of"))
    return any(zlib.crc32(key.encode()) % num_buckets == bucket for key in keys)
