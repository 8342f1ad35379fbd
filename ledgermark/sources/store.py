"""Transactional output directory whose tables and reports have fixed paths and are committed atomically.

Overwriting in place would leave partial output after a crash, and appending would duplicate it after a restart.
Instead, an update writes to its own staging directory, commits by publishing a small version file, and then
renames the staged directories into place. A run that finds unfinished renames completes them first::

    orders/part-*.parquet
    warehouse_revenue/part-*.txt
    _version-00000002.json
    _retired/v00000002/orders/        data replaced by version 2

A store supports one writer at a time. A run deletes only data it wrote itself. Replaced data from earlier runs
is archived under ``_retired``, and directories not listed in the version file are never modified.
"""

import itertools
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgermark.sources.files import Folder
from ledgermark.sources.scratch import new_scratch_folder, stage

# Prefix of a job's internal state tables. They are committed with its outputs but not listed as outputs.
STATE_PREFIX = "_state/"

ProgressMarker = int | str | None


class BucketLayout(NamedTuple):
    """A table's bucket ``count``, its non-empty (``filled``) buckets and its total row count bound (``most_rows``)."""

    count: int
    filled: list[int]
    most_rows: int


class OutputMetadata(NamedTuple):
    """Version file entry for one output. In CSV, a report has a single header and an export has one per file."""

    format: Literal["parquet", "report", "export"]
    schema: StructType
    buckets: BucketLayout | None = None


class Store:
    """A versioned set of named ``outputs`` under ``path``, which defaults to a new shared scratch directory.

    ``version`` is the number of updates so far, and ``mark`` is the job's marker of the input processed.
    Pass ``read_only`` to inspect a store that another job may be writing to.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, read_only: bool = False
    ):
        self.spark = spark
        self._root = Folder(spark, path or new_scratch_folder(spark))
        self.path = self._root.path
        self.is_updating = False
        self._own: set[str] = set()
        self._load()
        if self._renames and not read_only:
            self._put_in_place()

    def __contains__(self, name: str) -> bool:
        return name in self._contents

    def __getitem__(self, name: str) -> OutputMetadata:
        return self._contents[name]

    @property
    def outputs(self) -> dict[str, OutputMetadata]:
        """Metadata of the published tables and reports, excluding state tables."""
        return {
            name: metadata
            for name, metadata in self._contents.items()
            if not name.startswith(STATE_PREFIX)
        }

    def folder(self, name: str, bucket: int | None = None) -> str:
        """Return the path of an output or one of its buckets, or its staging path while a rename is pending."""
        output_dir = self._renames.get(name, name)
        if bucket is None:
            return self._root / output_dir
        return self._root / self._renames.get(
            f"{name}/bucket={bucket}", f"{output_dir}/bucket={bucket}"
        )

    def unused_folders(self) -> list[str]:
        """List obsolete directories from earlier runs, which the owner can delete while no job is running."""
        paths = [
            f"{parent}/{name}"
            for parent in ("_pending", "_retired")
            for name in self._root.file_sizes(f"{parent}/*")
        ]
        return [
            self._root / path
            for path in paths
            if not (self._renames and path == self._pending)
        ]

    def read(self, name: str, buckets: Iterable[int] | None = None) -> DataFrame:
        """Read a table, or only the given buckets. The DataFrame is valid until the next update ends."""
        metadata = self[name]
        if metadata.format != "parquet":
            raise ValueError(
                f"{name} is not a table; read it with sources.outputs.read_output"
            )
        if metadata.buckets is None:
            paths = [self.folder(name)]
        else:
            bucket_ids = (
                metadata.buckets.filled
                if buckets is None
                else set(buckets).intersection(metadata.buckets.filled)
            )
            paths = [self.folder(name, bucket) for bucket in bucket_ids]
        return self.spark.read.schema(metadata.schema).parquet(*paths)

    @contextmanager
    def update(self, mark: ProgressMarker = None) -> Iterator[None]:
        """Atomically commit the block's writes and the new ``mark``, or roll back if the block fails.

        Reads inside the block see its uncommitted writes. DataFrames created in it must not be used after it exits.
        """
        if self._renames:
            self._load()
            self._put_in_place()
        self.version, self.mark = self.version + 1, mark
        pending_dir = self._pending = self._root.reserve(
            f"_pending/v{self.version:08d}"
        )
        self._drafts = itertools.count()
        self.is_updating = True
        try:
            yield
            self._commit()
        except BaseException:
            self._load()
            if self._pending != pending_dir:
                self._root.discard(pending_dir)
            raise
        finally:
            self.is_updating = False
        written_paths = {*self._renames, _version_file_name(self.version)}
        self._put_in_place()
        self._own |= written_paths
        self._root.discard(pending_dir)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table with ``rows`` and return a DataFrame over the written files."""
        return stage(
            rows, self.new_folder(name, OutputMetadata("parquet", rows.schema))
        )

    def replace_all(
        self,
        rows: DataFrame,
        table_col: str,
        columns_by_table: Mapping[str, Sequence[str]],
    ) -> None:
        """Overwrite several tables in one pass, routing each row to the table named in ``table_col``."""
        staging_dir = self._draft()
        rows.write.partitionBy(table_col).parquet(self._root / staging_dir)
        for name, columns in columns_by_table.items():
            if self._root.exists(f"{staging_dir}/{table_col}={name}"):
                self._record(
                    name,
                    OutputMetadata("parquet", rows.select(*columns).schema),
                    f"{staging_dir}/{table_col}={name}",
                )
            else:
                self.replace(name, rows.select(*columns).limit(0))

    def replace_buckets(
        self,
        name: str,
        dfs: Sequence[DataFrame],
        num_buckets: int,
        max_rows: int,
        buckets: Iterable[int] | None = None,
    ) -> None:
        """Overwrite a table, or only the given ``buckets``. Each row's ``bucket`` must be below ``num_buckets``."""
        staging_dir = self._draft()
        for df in dfs:
            df.write.mode("append").partitionBy("bucket").parquet(
                self._root / staging_dir
            )
        non_empty = {
            int(dir_name.partition("=")[2])
            for dir_name in self._root.file_sizes(f"{staging_dir}/bucket=*")
        }
        if buckets is not None:
            for empty_bucket in set(buckets) - non_empty:
                self._root.make_folder(f"{staging_dir}/bucket={empty_bucket}")
            self._renames.update(
                {
                    f"{name}/bucket={bucket}": f"{staging_dir}/bucket={bucket}"
                    for bucket in buckets
                }
            )
            non_empty |= set(self[name].buckets.filled).difference(buckets)
        metadata = OutputMetadata(
            "parquet",
            dfs[0].drop("bucket").schema,
            BucketLayout(num_buckets, sorted(non_empty), max_rows),
        )
        self._record(name, metadata, staging_dir if buckets is None else None)

    def new_folder(self, name: str, metadata: OutputMetadata) -> str:
        """Return a staging path for the caller to write to. Its contents replace the named output on commit."""
        self._record(name, metadata, self._draft())
        return self.folder(name)

    def working_copy(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` for reuse within the current update. The copy is deleted when the update ends."""
        return stage(rows, self._root / self._draft())

    def _draft(self) -> str:
        return f"{self._pending}/{next(self._drafts)}"

    def _record(
        self, name: str, metadata: OutputMetadata, staging_dir: str | None
    ) -> None:
        if name not in self and self._root.exists(name):
            raise FileExistsError(f"{self._root / name} was not written by this store")
        self._contents[name] = metadata
        if staging_dir:
            for stale_target in [
                target
                for target in list(self._renames)
                if target.startswith(f"{name}/")
            ]:
                del self._renames[stale_target]
            self._renames[name] = staging_dir

    def _newest_version_file(self) -> str:
        return max(
            self._root.file_sizes("_version-*.json"), default=_version_file_name(0)
        )

    def _load(self) -> None:
        state = {
            "version": 0,
            "mark": None,
            "contents": {},
            "pending": None,
            "renames": {},
        }
        if (latest_file := self._newest_version_file()) != _version_file_name(0):
            state = json.loads(self._root.read_text(latest_file))
        self.version, self.mark, self._pending = (
            state["version"],
            state["mark"],
            state["pending"],
        )
        self._contents = {
            name: OutputMetadata(
                output_format,
                StructType.fromJson(schema),
                buckets and BucketLayout(*buckets),
            )
            for name, (output_format, schema, buckets) in state["contents"].items()
        }
        renames = (
            state["renames"]
            if self._pending and self._root.exists(self._pending)
            else {}
        )
        self._renames = {
            target: source
            for target, source in renames.items()
            if self._root.exists(source)
        }

    def _commit(self) -> None:
        if self._newest_version_file() != _version_file_name(self.version - 1):
            raise FileExistsError(
                f"Another job has updated {self.path} in the meantime"
            )
        contents = {
            name: metadata._replace(schema=metadata.schema.jsonValue())
            for name, metadata in self._contents.items()
        }
        state = {
            "version": self.version,
            "mark": self.mark,
            "pending": self._pending,
            "renames": self._renames,
        }
        self._root.publish_text(
            _version_file_name(self.version), json.dumps(state | {"contents": contents})
        )

    def _put_in_place(self) -> None:
        """Apply the committed renames: whole outputs first, then individual buckets within them."""
        with ThreadPoolExecutor() as pool:
            for is_bucket in (False, True):
                list(
                    pool.map(
                        self._swap,
                        [
                            target
                            for target in self._renames
                            if ("/bucket=" in target) == is_bucket
                        ],
                    )
                )
        self._renames = {}
        self._set_aside(_version_file_name(self.version - 1))

    def _swap(self, target: str) -> None:
        self._set_aside(target)
        self._root.rename(self._renames[target], target)

    def _set_aside(self, target: str) -> None:
        """Move ``target`` to the staging directory for deletion if this run wrote it; otherwise archive it."""
        if self._root.exists(target):
            written_by_this_run = not self._own.isdisjoint(
                [target, target.partition("/bucket=")[0]]
            )
            dest_dir = (
                f"{self._pending}/replaced"
                if written_by_this_run
                else f"_retired/v{self.version:08d}"
            )
            self._root.rename(
                target, f"{dest_dir}/{target.replace('/bucket=', '.bucket-')}"
            )


def _version_file_name(version: int) -> str:
    return f"_version-{version:08d}.json"
