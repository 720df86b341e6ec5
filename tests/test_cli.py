from datetime import date

from dealmill.cli import build_parser, main
from dealmill.sources.store import Store


def test_options_match_function_signature_and_date_defaults_to_today():
    options = build_parser().parse_args(["top_clients_by_region", "book", "--n", "3"])
    assert (options.source, options.n, options.as_of) == ("book", 3, date.today())


def test_help_lists_commands():
    assert "weekly_report_catch_up" in build_parser().format_help()


def test_prints_and_saves_result(spark, small_book, tmp_path, capsys):
    main(
        [
            "monthly_revenue",
            small_book,
            "--as-of",
            "2023-06-30",
            "--save",
            str(tmp_path),
        ]
    )
    assert "2023-12" in capsys.readouterr().out
    assert Store(spark, tmp_path).read("monthly_revenue").count() == 12
