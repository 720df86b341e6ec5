import csv
from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmill.plans.extracts import csv_to_report, run_deals_csv_export
from dealmill.schema import DEALS, EXTRACT, REPS
from dealmill.session import run_concurrently
from dealmill.sources import store as store_module
from dealmill.sources.extracts import HEADER, parse_lines, read_extract_files
from dealmill.sources.scratch import materialize, scratch_path, scratch_scope
from dealmill.sources.store import Store, publish
from dealmill.sources.tables import SchemaMismatch, read_table
from tests.helpers import make_df, make_table_df, collect_tuples


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    invalid_df = make_table_df(spark, DEALS, [{"deal_id": 1}]).drop("notes")
    invalid_df = invalid_df.withColumn(
        "deal_value", col("deal_value").cast("decimal(12,3)")
    )
    invalid_df.write.parquet(str(tmp_path / "deals.parquet"))
    with pytest.raises(
        SchemaMismatch, match=r"deal_value .* decimal\(12,3\); notes .* missing"
    ):
        read_table(spark, str(tmp_path), DEALS, verify=True)


def test_interrupted_commit_leaves_store_unchanged(spark, tmp_path, stop_at_commit):
    publish(spark.range(1), tmp_path, "a")
    with stop_at_commit(), Store(spark, tmp_path).commit(step=2) as txn:
        txn.replace_all({"a": spark.range(5), "b": spark.range(5)})
    store = Store(spark, tmp_path)
    assert (store.read("a").count(), "b" in store, store.notes) == (1, False, {})


def test_commit_from_stale_writer_is_rejected(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    publish(spark.range(1), tmp_path, "a")
    with pytest.raises(FileExistsError), stale_store.commit() as txn:
        txn.replace("a", spark.range(2))
    assert Store(spark, tmp_path).read("a").count() == 1


def test_reopened_store_loads_latest_version(spark, tmp_path):
    for version in range(1, 20):
        with Store(spark, tmp_path).commit(number=version):
            pass
        assert Store(spark, tmp_path).notes == {"number": version}


def test_appended_parts_are_compacted_in_tiers(spark, tmp_path, monkeypatch):
    def compact(log_df):
        return log_df.agg(F.sum("id").alias("id"))

    monkeypatch.setattr(store_module, "PARTS_PER_FOLD", 3)
    store = Store(spark, tmp_path)
    for _ in range(14):
        with store.commit() as txn:
            assert collect_tuples(txn.append("log", spark.range(1, 2), compact)) == [
                (1,)
            ]
    assert len(store.folders("log")) == 4
    assert sorted(collect_tuples(store.read("log"))) == [(1,), (1,), (3,), (9,)]


def test_scratch_path_is_under_shared_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    outer_df = materialize(spark.range(3), "outer")
    with scratch_scope() as retain:
        (inner_df,) = run_concurrently(spark, [lambda: materialize(outer_df, "inner")])
        published_df = publish(inner_df, None, "kept")
        result_df = retain(materialize(inner_df, "result"))
    assert [exists(df) for df in (outer_df, inner_df, published_df, result_df)] == [
        True,
        False,
        True,
        True,
    ]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "x")


def parse_and_collect(spark, *lines):
    return parse_lines(
        make_df(spark, "line_text string", [(line,) for line in lines])
    ).collect()


def test_valid_line_preserves_field_text(spark):
    (row,) = parse_and_collect(
        spark, "", HEADER, '"007"," A, ""B"" ",x\\,"",,"""",-0.5,"a\nb",2024-02-29, '
    )
    assert tuple(row)[1:] == (
        *(None, 7, ' A, "B" ', "x\\", None, None),
        *('"', Decimal("-0.50"), "a\nb", date(2024, 2, 29), " "),
    )


def test_malformed_line_reports_first_error(spark):
    # These lines are intentionally malformed.
    cases = {
        "1,,,,,,,,": "fields",
        "1,,,,,,,,,,": "fields",
        '1,a"b,,,,,,,,': "fields",
        '1,"a" ,,,,,,,,': "fields",
        "1,,,,,,,,,\n": "fields",
        ",,,,,,tbd,,,": "deal_id",
        "1,,,,,,1.005,,2024-13-01,": "deal_value",
        "1,,,,,,,,2023-02-29,": "close_date",
    }
    rows = parse_and_collect(spark, *cases)
    assert [row.problem for row in rows] == list(cases.values())
    assert all(row[name] is None for row in rows for name in EXTRACT.columns)


def test_large_field_is_not_truncated(spark):
    (row,) = parse_and_collect(spark, '1,"' + 'a""' * 200_000 + '",,,,,,,,')
    assert row.client_name == 'a"' * 200_000


def test_export_is_readable_by_standard_csv_reader(spark, awkward_book, tmp_path):
    exported_rows = run_deals_csv_export(spark, awkward_book, tmp_path).collect()
    records = []
    for path in Path(Store(spark, tmp_path).folders(EXTRACT.name)[0]).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file, strict=True)
        assert header == EXTRACT.columns
        records += rows
    assert sorted(records) == sorted(
        ["" if x is None else str(x) for x in row] for row in exported_rows
    )


def test_csv_load_keeps_last_valid_record_by_file_and_line(spark, tmp_path):
    def make_won_deal_line(value):
        return f"1,Alpha,,East,,Core,{value},closed won,2024-05-01,\r\n"

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text(f"{HEADER}\r\n{make_won_deal_line(1) * 9}")
    (tmp_path / "in" / "b +1%.csv").write_text(
        f"{HEADER}\r\n{make_won_deal_line(2)}{make_won_deal_line(3)}{make_won_deal_line('tbd')}"
    )
    store = Store(spark, tmp_path / "out")
    report_df = csv_to_report(
        read_extract_files(spark, str(tmp_path / "in")), store, 2024
    )
    assert collect_tuples(report_df) == [("2024-05", "Core", "East", 3, 1, 1)]
    assert collect_tuples(store.read("quarantine").select("file_name", "problem")) == [
        ("b +1%.csv", "deal_value")
    ]


# Dummy credentials for tests only.
DB_ENV_VARS = {
    "DB_HOST": "db.invalid",
    "DB_NAME": "book",
    "DB_USER": "app",
    "DB_PASS": "made-up",
}
