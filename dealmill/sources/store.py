"""A versioned table store with atomic multi-table commits.

Spark writes each part of a table to a new subdirectory. A versioned JSON manifest, written last,
lists the subdirectories that make up each table::

    <root>/deals/commit=000001-5f0c1e9a/close_year=2024/part-....parquet
    <root>/deals_upserts/commit=000002-77d2b0c4/part-....parquet
    <root>/_commits/000002.json

Readers use the latest manifest, so a failed run leaves the previous version readable and exposes no
partial writes. Upserts are stored alongside the base table and merged on read, so write cost is
proportional to the size of the change. Committed data is never moved or overwritten.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, year
from pyspark.sql.types import StructType

from dealmill.operators.rows import last_per_key, empty_dataframe, union_by_name
from dealmill.operators.skew import repartition_small_table
from dealmill.schema import DEALS
from dealmill.session import run_concurrently
from dealmill.sources.files import Folder
from dealmill.sources.scratch import scratch_path

PARTS_PER_FOLD = 16
PART_COLUMN = "commit"
EMPTY_PART = f"{PART_COLUMN}=none"
YEAR_COLUMN = "close_year"

# RFC 4180 quoting with a header. Whitespace is preserved; nulls and empty strings are both written
# as empty fields.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
FORMAT_OPTIONS = {"parquet": {}, "orc": {}, "json": {}, "text": {}, "csv": CSV_OPTIONS}

_written_in_this_run: set[str] = set()


def upserts_of(name: str) -> str:
    """Return the name of a table's upsert log, which adds ``version`` and ``deleted`` columns."""
    return f"{name}_upserts"


class StoreSnapshot:
    """A snapshot of the tables and commit metadata (``notes``) recorded in one manifest."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping, notes: Mapping):
        self.spark = spark
        self.root = root
        self.tables = dict(tables)
        self.notes = dict(notes)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return a table's data directories, oldest first, excluding its upsert log."""
        return [f"{self.root}/{part}" for part in self._entry(name)["parts"]]

    def read(self, name: str, close_year: int | None = None) -> DataFrame:
        """Read a table with upserts applied. For deals, ``close_year`` prunes other partitions."""
        df = self._read(name, self._entry(name)["parts"], close_year)
        if upserts_of(name) in self:
            key = df.columns[0]
            upserts = self.read(upserts_of(name))
            changed = last_per_key(upserts, [key], ["version"]).filter(~col("deleted"))
            unchanged = df.join(upserts.select(key), key, "left_anti")
            df = union_by_name([unchanged, changed]).select(*df.columns)
        return df if close_year is None else df.filter(year("close_date") == close_year)

    def read_or_empty(self, name: str, template: DataFrame) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of ``template`` if missing."""
        return (
            self.read(name)
            if name in self
            else empty_dataframe(self.spark, template.schema)
        )

    def _entry(self, name: str) -> dict:
        if name not in self:
            raise LookupError(f"no table {name!r} has been published in {self.root}")
        return self.tables[name]

    def _read(
        self, name: str, parts: Sequence[str], close_year: int | None = None
    ) -> DataFrame:
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        if not parts:
            return empty_dataframe(self.spark, schema)
        if entry.get("by_year"):
            schema.add(YEAR_COLUMN, "integer")
        reader = self.spark.read.schema(schema).options(
            **FORMAT_OPTIONS[entry["format"]]
        )
        df = reader.load([f"{self.root}/{part}" for part in parts], entry["format"])
        if not entry.get("by_year"):
            return df
        filtered = (
            df if close_year is None else df.filter(col(YEAR_COLUMN) == close_year)
        )
        return filtered.drop(YEAR_COLUMN)


class Draft(StoreSnapshot):
    """The next, uncommitted version of a store. Unmodified tables carry over."""

    def __init__(self, store: Store, notes: Mapping):
        super().__init__(
            store.spark, store.root, store.tables, {**store.notes, **notes}
        )
        self.version = store.version + 1

    def replace(
        self,
        name: str,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Replace a table's contents with ``df`` and return the rows read back from storage.

        ``cluster_by`` range-partitions and sorts the data, so lookups on its first column skip
        most files. The Parquet deals table is always partitioned by close year. For other tables,
        ``compression`` overrides the format's default codec.
        """
        part = f"{name}/{PART_COLUMN}={self.version:06d}-{uuid4().hex[:8]}"
        entry = {
            "format": file_format,
            "schema": df.schema.jsonValue(),
            "parts": [part],
        }
        folder = f"{self.root}/{part}"
        _written_in_this_run.add(folder)
        if (name, file_format) == (
            DEALS.name,
            "parquet",
        ) and "close_date" in df.columns:
            entry["by_year"] = True
            _write_by_year(df, folder)
        else:
            if cluster_by:
                df = df.repartitionByRange(*cluster_by).sortWithinPartitions(
                    *cluster_by
                )
            writer = df.write.partitionBy(*partition_by).options(
                **FORMAT_OPTIONS[file_format]
            )
            if compression:
                writer = writer.option("compression", compression)
            writer.save(folder, file_format)
        self.tables[name] = {**entry, "appends": 1}
        self.drop(upserts_of(name))
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], file_format: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Replace several independent tables concurrently."""
        writes = [
            partial(self.replace, name, df, file_format) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, writes)))

    def append(
        self,
        name: str,
        df: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
        cluster_by: Sequence[str] = (),
        presorted: bool = False,
    ) -> DataFrame:
        """Append ``df`` as a new part and return only the appended rows, read back from storage.

        Compaction is tiered: every ``PARTS_PER_FOLD`` parts in a tier are merged into one part in
        the next. Part count and write amplification therefore grow only logarithmically. For log
        tables, pass a ``fold`` function that compacts any contiguous segment of the log without
        changing its meaning.

        Set ``presorted`` if each input file is already sorted by ``cluster_by``. This skips the
        shuffle, but lookups read one page from every file until the parts are compacted.
        """
        previous = self.tables.get(name, {"parts": [], "appends": 0})
        if previous.get("by_year") or upserts_of(name) in self:
            raise ValueError(f"{name} has one row per key; change it with upsert")
        if name in self and StructType.fromJson(previous["schema"]).names != df.columns:
            df = union_by_name([self._read(name, []), df])
        appended = self.replace(name, df, cluster_by=() if presorted else cluster_by)
        parts = previous["parts"] + self.tables[name]["parts"]
        num_appends = previous["appends"] + 1
        num_to_compact = _count_parts_to_compact(num_appends)
        if num_to_compact > 1:
            segment = self._read(name, parts[-num_to_compact:])
            self.replace(
                name, fold(segment) if fold else segment, cluster_by=cluster_by
            )
            parts[-num_to_compact:] = self.tables[name]["parts"]
        self.tables[name].update(parts=parts, appends=num_appends)
        return appended

    def upsert(self, name: str, df: DataFrame, presorted: bool = False) -> None:
        """Upsert rows keyed on the first column, deleting those flagged as ``deleted``.

        For ``presorted``, see ``append``.
        """
        if name not in self:
            schema = df.drop("deleted").schema.jsonValue()
            self.tables[name] = {
                "format": "parquet",
                "schema": schema,
                "parts": [],
                "appends": 0,
            }
        key_columns = df.columns[:1]
        deduplicate = partial(last_per_key, keys=key_columns, order=["version"])
        versioned = df.withColumn("version", lit(self.version))
        self.append(upserts_of(name), versioned, deduplicate, key_columns, presorted)

    def drop(self, name: str) -> None:
        self.tables.pop(name, None)


class Store(StoreSnapshot):
    """The latest committed version of the tables under ``root``. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, str(root).rstrip("/"), {}, {})
        self._commits = Folder(spark, f"{self.root}/_commits")
        self.version = self._newest_version()
        if self.version:
            manifest = json.loads(self._commits.read_text(_manifest_name(self.version)))
            self.tables = manifest["tables"]
            self.notes = manifest["notes"]

    @classmethod
    def at(cls, spark: SparkSession, output: str | None, purpose: str) -> Store:
        """Open the store at ``output``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, output or scratch_path(spark, purpose))

    @contextmanager
    def commit(self, **notes: object) -> Iterator[Draft]:
        """Yield a draft and commit it, along with ``notes``, if the block exits without error."""
        draft = Draft(self, notes)
        yield draft
        manifest = json.dumps({"tables": draft.tables, "notes": draft.notes})
        self._commits.create_text(_manifest_name(draft.version), manifest)
        self.version, self.tables, self.notes = draft.version, draft.tables, draft.notes

    def expire(self) -> list[str]:
        """Delete superseded parts written by this process and return the other superseded paths.

        Directories from earlier runs are never deleted here; their owner must clean them up.
        DataFrames read from a superseded version must be consumed before calling this.
        """
        latest = Store(self.spark, self.root)
        active = {folder for name in latest.tables for folder in latest.folders(name)}
        superseded = {
            f"{self.root}/{name}/{part}"
            for name in {*latest.tables, *map(upserts_of, latest.tables)}
            for part in Folder(self.spark, f"{self.root}/{name}").names()
            if part.startswith(f"{PART_COLUMN}=") and part != EMPTY_PART
        } - active
        for folder in _written_in_this_run & superseded:
            Folder(self.spark, folder).remove()
        return sorted(superseded - _written_in_this_run)

    def _newest_version(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list every manifest.
        """
        latest, step = 0, 1
        while step:
            if self._commits.has(_manifest_name(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest


def publish(
    df: DataFrame, output: str | None, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Replace one table in the store at ``output`` and return the rows read back from storage."""
    with Store.at(df.sparkSession, output, name).commit() as draft:
        return draft.replace(name, df, file_format)


def _write_by_year(deals: DataFrame, folder: str) -> None:
    """Write deals partitioned by close year, with each task splitting its own rows.

    An empty table is written as an empty file to preserve its schema.
    """
    df = repartition_small_table(
        deals.withColumn(YEAR_COLUMN, year("close_date")), YEAR_COLUMN
    )
    sorted_deals = df.sortWithinPartitions(YEAR_COLUMN, deals.columns[0])
    sorted_deals.write.partitionBy(YEAR_COLUMN).parquet(folder)
    if not any(
        name.startswith(YEAR_COLUMN)
        for name in Folder(deals.sparkSession, folder).names()
    ):
        deals.limit(0).write.parquet(f"{folder}/{YEAR_COLUMN}=0")


def _count_parts_to_compact(appends: int) -> int:
    """Return how many trailing parts to compact after the given number of appends."""
    num_parts = 1
    while appends % PARTS_PER_FOLD == 0:
        num_parts = num_parts + PARTS_PER_FOLD - 1
        appends = appends // PARTS_PER_FOLD
    return num_parts


def _manifest_name(version: int) -> str:
    return f"{version:06d}.json"
