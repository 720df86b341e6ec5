from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from dealmill.functions import labels
from dealmill.functions.names import name_core
from dealmill.functions.periods import Period, quarter_key, seconds_between, week_start
from dealmill.functions.ratios import percent, ratio
from dealmill.functions.stages import stage_position, standard_stage
from tests.helpers import make_df


def evaluate(spark, data_type, function, values):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function("x")).collect()]


def assert_maps(spark, data_type, function, cases):
    assert evaluate(spark, data_type, function, cases) == list(cases.values())


@pytest.mark.parametrize("scale", [0, 1, 2, 6])
def test_ratio_matches_exact_arithmetic(spark, scale):
    rng = Random(scale)

    def random_amount():
        cents = rng.randrange(1, 10 ** rng.randrange(1, 21))
        return Decimal(cents * rng.choice([1, -1])).scaleb(-2)

    pairs = [(random_amount(), random_amount()) for _ in range(2_000)]
    df = make_df(spark, "n decimal(22,2), d decimal(22,2)", pairs)
    for n, d, result in df.withColumn(
        "r", ratio("n", "d", DecimalType(30, scale))
    ).collect():
        exact = Fraction(n) / Fraction(d) * 10**scale
        rounded = int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        assert Fraction(result) == Fraction(rounded, 10**scale)


def test_percent_rounds_only_once(spark):
    total = Decimal("2" + "0" * 18)
    tie = total / 2_000
    pairs = [
        (tie, total),
        (tie - Decimal("0.01"), total),
        (-tie, total),
        (tie, Decimal(0)),
    ]
    result = make_df(spark, "n decimal(22,2), d decimal(22,2)", pairs).select(
        percent("n", "d")
    )
    assert [row[0] for row in result.collect()] == [
        Decimal("0.1"),
        0,
        Decimal("-0.1"),
        None,
    ]


def test_standard_stage_normalizes_only_ascii_case_and_spaces(spark):
    cases = {
        "  closed   WON ": "Closed Won",
        "in progress": "In Progress",
        "Lead": "Lead",
    }
    unchanged = [
        "Closed\tWon",
        "Lead\n",
        "Qualıfied",
        "Propoſal",
        "ClosedWon",
        "",
        None,
    ]
    assert_maps(
        spark, "string", standard_stage, cases | {text: text for text in unchanged}
    )


def test_unlisted_stages_have_position_zero(spark):
    cases = {"Lead": 1, "Closed Lost": 6, "In Progress": 0, None: 0}
    assert_maps(spark, "string", lambda x: stage_position(stage=x), cases)


def test_currency_labels(spark):
    dollars = {
        "1234567.50": "$1,234,568",
        "2.50": "$2",
        "-1200": "$-1,200",
        "-0.40": "$0",
    }
    thousands = {"11450": "$11.5K", "-50": "$-0.1K"}
    millions = {"1250295000": "$1250.30M", "0": "$0.00M"}
    formats = {
        labels.dollars: dollars,
        labels.thousands: thousands,
        labels.millions: millions,
    }
    for label, cases in formats.items():
        assert_maps(
            spark,
            "decimal(22,2)",
            label,
            {Decimal(x): text for x, text in cases.items()},
        )


def test_date_labels_and_keys(spark):
    sunday = date(2024, 3, 3)
    assert_maps(spark, "date", labels.month_label, {sunday: "Mar 2024"})
    assert_maps(spark, "date", labels.date_label, {sunday: "March 03, 2024"})
    assert_maps(spark, "date", quarter_key, {sunday: "2024-Q1"})
    assert_maps(spark, "date", week_start, {sunday: date(2024, 2, 26)})


def test_name_core_keeps_letters_digits_and_accents(spark):
    assert_maps(
        spark,
        "string",
        name_core,
        {'"Élan" & Co. 24 🌿': "élanco24", "БОР-1": "бор1", "!": ""},
    )


def test_name_core_normalizes_greek_sigma_regardless_of_spacing(spark):
    spellings = ["ΝΙΚΟΣ ΠΑΠΑΣ ΑΕ", "ΝΙΚΟΣΠΑΠΑΣΑΕ", "Νικος Παπας αε"]
    assert_maps(spark, "string", name_core, dict.fromkeys(spellings, "νικοσπαπασαε"))


def test_periods():
    assert Period.of(2024, "H2").end == date(2025, 1, 1)
    assert Period.of(2024, "Q1").previous == Period.of(2023, "Q4")
    assert Period.of(2024).previous == Period.of(2023)
    with pytest.raises(ValueError, match="Q5"):
        Period.of(2024, "Q5")


def test_seconds_between_ignores_dst_transitions(strained):
    timestamps = [(datetime(2025, 3, 9, 2, 30), datetime(2025, 3, 10, 2, 30, 0, 1))]
    df = make_df(strained, "a timestamp_ntz, b timestamp_ntz", timestamps)
    assert df.select(seconds_between("a", col("b"))).first()[0] == Decimal(
        "86400.000001"
    )
