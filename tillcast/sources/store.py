"""A store of named, versioned Parquet tables with atomic writes.

Plain Parquet has no transactions, and overwriting a table while a job reads it loses data. Each
write is therefore staged in its own directory under `_pending`, then committed by moving it to a
versioned directory once Spark has written the `_SUCCESS` marker:

    sales/0000000001-append-0-1f0c22ab/
    sales/0000000002-replace-0-9d41e07c/
    sales/0000000003-append-0-52b8aa10/

A table consists of its latest `replace` commit and all later `append` commits. Summary tables may
instead be partitioned by month, in which case the latest version of each partition is used.
Commits are immutable, so a DataFrame sees a snapshot of the table as of the time it was read.
Concurrent writers to the same table are not supported.
"""

import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, split_part
from pyspark.sql.types import StructType

from tillcast.schemas import table_schema
from tillcast.sources import filesystem

_APPEND = "append"
_REPLACE = "replace"
_SOME_MONTHS = "months"
_ALL_MONTHS = "allmonths"
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
_RETAINED_VERSIONS = 10


class _Write(NamedTuple):
    version: int
    mode: str
    progress: int
    path: str


@dataclass
class _ListingCache:
    """Commits keyed by table path, cached for the duration of `Store.listed_once`."""

    kept: dict[str, list[_Write]] | None = None


@dataclass(frozen=True)
class Table:
    """A versioned table. `seed` lists read-only Parquet paths that provide its initial data."""

    spark: SparkSession
    path: str
    schema: StructType | None = None
    seed: Sequence[str] = ()
    _listings: _ListingCache = field(default_factory=_ListingCache, repr=False)
    _own_replacements: list[str] = field(default_factory=list, init=False, repr=False)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there are no commits."""
        return max((commit.version for commit in self._writes()), default=0)

    def progress(self) -> int | None:
        """Return the latest commit's progress marker, or None if there are no commits.

        A derived table records the last source version or batch ID it applied. The marker is
        committed atomically with the data, so a restarted job can skip work it has already done.
        """
        commits = self._writes()
        return commits[-1].progress if commits else None

    def paths(self) -> list[str]:
        """Return the Parquet paths in the current snapshot."""
        commits = self._writes()
        base_version = _latest_rewrite_version(commits)
        active = {
            commit.path: commit.mode
            for commit in commits
            if commit.version >= base_version
        }
        unpartitioned = [
            path for path, mode in active.items() if mode in (_APPEND, _REPLACE)
        ]
        partition_paths = {}
        if len(unpartitioned) < len(active):
            for path in filesystem.glob(
                self.spark, filesystem.join(self.path, "*/month=*")
            ):
                commit_dir, _, partition = path.rpartition("/")
                if commit_dir in active:
                    partition_paths[partition] = path
        return [
            *(() if base_version else self.seed),
            *unpartitioned,
            *partition_paths.values(),
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. A table with a schema but no data reads as empty."""
        return self._scan(self.paths())

    def read_months(self, months: Collection[int], schema: StructType) -> DataFrame:
        """Read the given month partitions of a table written by `replace_months`."""
        suffixes = tuple(f"/month={month}" for month in months)
        return self._scan(
            [path for path in self.paths() if path.endswith(suffixes)], schema
        )

    def is_monthly(self) -> bool:
        """Return whether the latest commit was written by `replace_months`."""
        return any(
            commit.mode in (_SOME_MONTHS, _ALL_MONTHS) for commit in self._writes()[-1:]
        )

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after `version`, or None if an overwrite has occurred since."""
        new_commits = [commit for commit in self._writes() if commit.version > version]
        if any(commit.mode != _APPEND for commit in new_commits):
            return None
        return self._scan([commit.path for commit in new_commits])

    def stream_appends(self) -> DataFrame:
        """Read the table's committed appends as a stream."""
        pattern = filesystem.join(self.path, f"*-{_APPEND}-*")
        append_paths = filesystem.glob(self.spark, pattern)
        uncommitted = set(append_paths) - {commit.path for commit in self._writes()}
        dir_name = split_part("_metadata.file_path", lit("/"), lit(-2))
        df = self.spark.readStream.schema(self.schema).parquet(pattern)
        return (
            df.filter(~dir_name.isin(*map(_basename, uncommitted)))
            if uncommitted
            else df
        )

    def append(self, df: DataFrame, progress: int = 0) -> None:
        """Append `df` to the table."""
        with self._writing(_APPEND, progress) as pending_dir:
            self._conformed(df).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                pending_dir
            )

    def replace(self, df: DataFrame, progress: int = 0) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        with self._writing(_REPLACE, progress) as pending_dir:
            self._conformed(df).write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                pending_dir
            )

    def replace_months(
        self, df: DataFrame, month: Column, progress: int, *, keep_others: bool
    ) -> None:
        """Overwrite the month partitions present in `df`. `month` gives each row's month number."""
        monthly_df = (
            self._conformed(df).withColumn("month", month).hint("rebalance", "month")
        )
        with self._writing(
            _SOME_MONTHS if keep_others else _ALL_MONTHS, progress
        ) as pending_dir:
            monthly_df.write.options(**_SUCCESS_MARKER_OPTIONS).partitionBy(
                "month"
            ).parquet(pending_dir)
            if not filesystem.glob(self.spark, filesystem.join(pending_dir, "month=*")):
                # An empty partitioned write creates no data files; add one to preserve the schema.
                df.limit(0).write.parquet(filesystem.join(pending_dir, "month=none"))

    def forget_old_replacements(self) -> None:
        """Delete superseded overwrites made by this instance, retaining its most recent versions.

        Streams call this after each batch to limit storage growth during long runs.
        """
        expired_paths = set(self._own_replacements[:-_RETAINED_VERSIONS])
        for path in expired_paths and expired_paths.intersection(
            self.superseded_paths()
        ):
            fs, hadoop_path = filesystem.resolve_path(self.spark, path)
            fs.delete(hadoop_path, True)
            self._own_replacements.remove(path)

    def superseded_paths(self) -> list[str]:
        """Return the directories superseded by later commits, for a retention job to delete."""
        paths = self.paths()
        in_use = {*paths, *(path.rpartition("/")[0] for path in paths)}
        return [commit.path for commit in self._writes() if commit.path not in in_use]

    def _writes(self) -> list[_Write]:
        cache = self._listings.kept
        if cache is None:
            return self._list_writes()
        if self.path not in cache:
            cache[self.path] = self._list_writes()
        return cache[self.path]

    def _list_writes(self) -> list[_Write]:
        markers = filesystem.glob(
            self.spark, filesystem.join(self.path, "*-*-*-*/_SUCCESS")
        )
        # Without atomic renames, a directory that is still in `_pending` is only partially moved.
        pending = markers and filesystem.glob(
            self.spark, filesystem.join(self.path, "_pending/*")
        )
        pending_names = set(map(_basename, pending))
        commits = []
        for commit_dir in (marker.rpartition("/")[0] for marker in markers):
            if _basename(commit_dir) not in pending_names:
                version, mode, progress, _ = _basename(commit_dir).split("-")
                commits.append(_Write(int(version), mode, int(progress), commit_dir))
        return commits

    def _scan(self, paths: list[str], schema: StructType | None = None) -> DataFrame:
        schema = schema or self.schema
        if schema is None:
            if not paths:
                raise FileNotFoundError(f"No table has been written to {self.path}.")
            return self.spark.read.parquet(*paths)
        df = self.spark.read.schema(schema).parquet(*paths)
        return df if paths else df.limit(0)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return (
            df if self.schema is None else df.select(*self.schema.names).to(self.schema)
        )

    @contextmanager
    def _writing(self, mode: str, progress: int) -> Iterator[str]:
        """Yield a pending directory to write to, and commit it if the block succeeds."""
        commits = self._writes()
        version = commits[-1].version + 1 if commits else 1
        # The random suffix prevents a retry from colliding with a failed attempt's output.
        dir_name = f"{version:010d}-{mode}-{progress}-{uuid.uuid4().hex[:8]}"
        pending_dir = filesystem.join(self.path, "_pending", dir_name)
        yield pending_dir
        path = filesystem.resolve_path(
            self.spark, filesystem.join(self.path, dir_name)
        )[1].toString()
        filesystem.move(self.spark, pending_dir, path)
        commits.append(_Write(version, mode, progress, path))
        if mode != _APPEND:
            self._own_replacements.append(path)


def _basename(path: str) -> str:
    return path.rpartition("/")[2]


def _latest_rewrite_version(commits: Sequence[_Write]) -> int:
    return max(
        (c.version for c in commits if c.mode in (_REPLACE, _ALL_MONTHS)), default=0
    )


@dataclass(frozen=True)
class Store:
    """The tables under a root directory. `seeds` maps table names to initial Parquet paths."""

    spark: SparkSession
    root: str
    seeds: Mapping[str, Sequence[str]] = field(default_factory=dict)
    _opened: dict[str, Table] = field(default_factory=dict, init=False, repr=False)
    _listings: _ListingCache = field(
        default_factory=_ListingCache, init=False, repr=False
    )

    def table(self, name: str) -> Table:
        """Return a published table. Unknown names are rejected, so `name` may be user input."""
        return self._open(name, table_schema(name))

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a published table."""
        return self.table(name).read()

    def derived(self, name: str) -> Table:
        """Return a job's internal table, such as a summary, model, audit or quarantine table."""
        return self._open(f"derived/{name}", None)

    def forget_old_replacements(self) -> None:
        """Apply `Table.forget_old_replacements` to every table opened through this instance."""
        for table in list(self._opened.values()):
            table.forget_old_replacements()

    @contextmanager
    def listed_once(self) -> Iterator[None]:
        """Cache table listings within the block. Only this instance's writes update the cache."""
        self._listings.kept = {}
        try:
            yield
        finally:
            self._listings.kept = None

    def _open(self, table_dir: str, schema: StructType | None) -> Table:
        path = filesystem.join(self.root, table_dir)
        table = Table(
            self.spark, path, schema, self.seeds.get(table_dir, ()), self._listings
        )
        return self._opened.setdefault(table_dir, table)
