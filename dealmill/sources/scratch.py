"""Manage intermediate tables in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from dealmill.sources.files import Folder

_scoped_folders: ContextVar[list[Folder]] = ContextVar("written_in_scope")
_folder_by_dataframe: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new path under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on one machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealmill-"))
        root = sc.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/dealmill-{sc.applicationId}/{purpose}-{uuid4().hex[:12]}"
    )


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    The result survives executor loss, has no lineage, and gives the optimizer accurate size stats.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path, compression=compression)
    materialized = spark.read.schema(rows.schema).parquet(path)
    _folder_by_dataframe[materialized] = Folder(spark, path)
    _scoped_folders.get([]).append(_folder_by_dataframe[materialized])
    return materialized


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the tables materialized inside the block.

    DataFrames built inside the block must be consumed or published before it exits. Yields a
    function that exempts a materialized table from this scope's cleanup.
    """
    scope_folders: list[Folder] = []
    outer_scope_folders = _scoped_folders.get([])

    def retain(df: DataFrame) -> DataFrame:
        scope_folders.remove(_folder_by_dataframe[df])
        outer_scope_folders.append(_folder_by_dataframe[df])
        return df

    token = _scoped_folders.set(scope_folders)
    try:
        yield retain
    finally:
        _scoped_folders.reset(token)
        for folder in scope_folders:
            folder.remove()
