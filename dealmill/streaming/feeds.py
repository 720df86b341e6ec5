"""Streaming sources: landing directories and replays of archived tables."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, md5
from pyspark.sql.streaming import DataStreamReader

from dealmill.operators.skew import estimate_size_bytes, estimate_partition_count
from dealmill.schema import CHANGES, EXTRACT_LINES
from dealmill.sources.extracts import line_columns
from dealmill.sources.store import Store
from dealmill.sources.tables import read_table

REPLAY_BATCHES = 3
MIN_FILE_BYTES = 1 << 20
FILE_KEY = "file_key"


def stream_changes(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream deal changes from Parquet files as they arrive in ``folder``."""
    return (
        _build_file_reader(spark, files_per_batch)
        .schema(CHANGES.schema)
        .parquet(folder)
    )


def stream_extracts(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw lines from CSV files as they arrive in ``folder``."""
    lines = _build_file_reader(spark, files_per_batch).text(
        folder, recursiveFileLookup=True
    )
    return lines.select(*line_columns())


def replay_changes(
    source: str, store: Store, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived change table as a stream, split into batches by arrival time."""
    changes = read_table(store.spark, source, CHANGES, verify=True)
    num_files = num_batches * estimate_partition_count(
        changes, num_batches * MIN_FILE_BYTES
    )
    indexed = changes.withColumn("row", col("_metadata.row_index"))
    partitioned = indexed.repartitionByRange(num_files, "received_at", "row").drop(
        "row"
    )
    return stream_changes(
        store.spark, *_write_landing_files(partitioned, store, num_batches)
    )


def replay_extracts(
    source: str, store: Store, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay archived extract lines as a text file stream, partitioned by their source file.

    A large file may be split into parts. Partition directories use a hash of the file name, so
    the path is valid on any file system. The original file name is restored with a join.
    """
    lines = read_table(store.spark, source, EXTRACT_LINES, verify=True)
    keyed_lines = lines.withColumn(FILE_KEY, concat(lit("x"), md5("file_name")))
    write_options = {"file_format": "text", "partition_by": [FILE_KEY]}
    folder, files_per_batch = _write_landing_files(
        keyed_lines.select("line_text", FILE_KEY), store, num_batches, **write_options
    )
    landing_store = _get_landing_store(store)
    if "file_names" not in landing_store:
        with landing_store.commit() as draft:
            draft.replace(
                "file_names", keyed_lines.select(FILE_KEY, "file_name").distinct()
            )
    reader = _build_file_reader(store.spark, files_per_batch).schema(
        f"value string, {FILE_KEY} string"
    )
    with_file_names = reader.text(folder).join(
        landing_store.read("file_names"), FILE_KEY
    )
    return with_file_names.select("file_name", col("value").alias("line_text"))


def _get_landing_store(store: Store) -> Store:
    return Store(store.spark, f"{store.root}/landing")


def _write_landing_files(
    archive: DataFrame, store: Store, num_batches: int, **write_options
) -> tuple[str, int]:
    """Write an archive to the job's landing store; return the directory and files per batch.

    The files are written only once, so a restarted job reads the same input.
    """
    landing_store = _get_landing_store(store)
    size_bytes = estimate_size_bytes(archive)
    if "files" not in landing_store:
        with landing_store.commit(archive_bytes=size_bytes) as draft:
            written_df = draft.replace("files", archive, **write_options)
            draft.notes["files_per_batch"] = ceil(
                len(written_df.inputFiles()) / num_batches
            )
    if landing_store.notes["archive_bytes"] != size_bytes:
        raise ValueError(
            f"{store.root} was filled from a different archive; choose a new output"
        )
    return landing_store.folders("files")[0], landing_store.notes["files_per_batch"]


def _build_file_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader with effectively no file age limit.

    By default Spark skips files that are more than a week older than the newest file.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
