"""Streaming ingestion of CSV extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dealmill.functions.measures import total
from dealmill.operators.rows import sum_by_key, union_by_name
from dealmill.schema import EXTRACT
from dealmill.sources.extracts import bad_lines, filter_valid_records, parse_lines
from dealmill.sources.scratch import cached
from dealmill.sources.store import Draft, Store
from dealmill.streaming.feeds import replay_extracts
from dealmill.streaming.job import StreamingJob


class ExtractIngest(StreamingJob):
    """Appends valid records to ``deal_extract`` and invalid lines to ``quarantine``, exactly once.

    The result is the ``load_log``, which summarises the loaded and quarantined lines per file.
    """

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def apply(self, batch: DataFrame, draft: Draft) -> None:
        with cached(batch):
            written_dfs = [
                draft.append(EXTRACT.name, filter_valid_records(batch)),
                draft.append("quarantine", bad_lines(batch)),
            ]
        log = (
            union_by_name(written_dfs)
            .groupBy("file_name")
            .agg(
                count("deal_id").alias("good_lines"),
                count("problem").alias("bad_lines"),
                total().alias("total_value"),
            )
        )
        draft.append("load_log", log, fold=_sum_by_file)

    def result(self) -> DataFrame:
        return _sum_by_file(self.store.read("load_log"))


def _sum_by_file(log: DataFrame) -> DataFrame:
    return sum_by_key(log, ["file_name"])


def run_stream_csv_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Ingest the extract files as a stream, and return the load log."""
    store = Store.at(spark, output, "csv-ingest")
    return ExtractIngest(store).drain(replay_extracts(source, store))
