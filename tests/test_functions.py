"""Tests for the label, date, name and amount functions."""

from __future__ import annotations

import statistics
from calendar import FRIDAY, WEDNESDAY
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fiscalign.functions import amounts, dates, labels, names, robust
from tests.inputs import day, days, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that applies a column function and maps each input value to its result."""

    def apply(column_fn, data_type: str, values) -> dict:
        df = make_df(spark, f"value {data_type}", zip(values))
        return dict(df.select("value", column_fn(F.col("value"))).collect())

    return apply


@given(st.dates(date(1990, 1, 1), date(2100, 1, 1)))
def test_cutoff_is_latest_wednesday_at_least_two_days_before_run_date(run_date):
    cutoff = dates.get_cutoff_date(run_date)
    assert cutoff.weekday() == WEDNESDAY
    assert 2 <= (run_date - cutoff).days <= 8


def test_cutoff_advances_on_friday(evaluate):
    week = days(day("2018-12-10"), day("2018-12-16"))
    expected = dict(
        zip(week, [day("2018-12-05")] * 4 + [day("2018-12-12")] * 3, strict=True)
    )
    assert evaluate(dates.data_cutoff, "date", week) == expected
    assert {run_date: dates.get_cutoff_date(run_date) for run_date in week} == expected


def test_first_run_is_earliest_friday_whose_cutoff_includes_date(evaluate):
    for sale_date, run_date in evaluate(
        dates.first_run_with, "date", days(day("2018-12-24"), day("2019-01-08"))
    ).items():
        assert run_date.weekday() == FRIDAY
        assert 0 <= (dates.get_cutoff_date(run_date) - sale_date).days < 7


def test_day_buckets_have_equal_width_before_and_after_epoch(evaluate):
    buckets = evaluate(
        lambda date_col: dates.day_bucket(date_col, 4),
        "date",
        days(day("1969-12-24"), day("1970-01-08")),
    )
    assert sorted(buckets.values()) == [-2] * 4 + [-1] * 4 + [0] * 4 + [1] * 4


def test_parse_date_accepts_only_valid_us_and_iso_dates(evaluate):
    valid = dict.fromkeys(
        ["2/3/2019", "02/03/2019", "2019-02-03", " 2/3/2019  "], day("2019-02-03")
    )
    invalid = ["2/29/2019", "13/1/2019", "1/1/0000", "2/3/19", "2019-2-3"]
    invalid += ["2019-02-03 00:00", "2/3/2019\n", "٢/3/2019", ""]
    expected = (
        valid | {"2/29/2020": day("2020-02-29")} | dict.fromkeys([*invalid, None])
    )
    assert evaluate(dates.parse_date, "string", expected) == expected


def test_parse_day_count_accepts_only_one_to_four_digits(evaluate):
    expected = {"91": 91, " 0098 ": 98, "0": 0} | dict.fromkeys(
        ["91.0", "-91", "+91", "12345", "９１", "9 1", ""]
    )
    assert evaluate(dates.parse_day_count, "string", expected) == expected


def test_labels_shift_across_decades_and_centuries(evaluate):
    expected = {"4Q2010": "4Q2009", "1Q2020": "1Q2019", "Prelim2Q2000": "Prelim2Q1999"}
    assert (
        evaluate(lambda label: labels.shift_label(label, -1), "string", expected)
        == expected
    )


def test_normalize_quarter_expands_two_digit_years(evaluate):
    invalid = ["5Q18", "4q18", "4Q018", "4Q18 ", "Prelim4Q2018"]
    expected = {"4Q18": "4Q2018", "4Q1999": "4Q1999"} | dict.fromkeys(invalid)
    assert evaluate(labels.normalize_quarter, "string", expected) == expected


def test_canonical_name_removes_all_adjusted_markers(evaluate):
    expected = {
        "x_adjusted": "x",
        "x_adjusted_y_adjusted": "x_y",
        "x_Adjusted": "x_Adjusted",
        None: None,
    }
    assert evaluate(names.canonical_name, "string", expected) == expected


def test_folder_names_are_sanitized_and_unique(evaluate):
    folders = evaluate(
        names.folder_name, "string", ["feed", "Feed", "", "a/b", "店" * 250]
    )
    assert folders["feed"] == "feed"
    assert len(set(folders.values())) == 5
    assert all(
        folder.replace("-", "").isalnum() and len(folder) <= 64
        for folder in folders.values()
    )


def test_multiply_amount_preserves_ten_decimal_places(evaluate):
    amount = Decimal("9999999999.9999999999")
    weighted = evaluate(
        lambda count: amounts.multiply_amount(F.lit(amount), count),
        "bigint",
        [1, 3, 10**7],
    )
    assert weighted == {count: amount * count for count in weighted}


def test_growth_requires_positive_base(evaluate):
    expected = {4: 0.5, 0: None, -4: None, None: None}
    assert (
        evaluate(lambda previous: amounts.growth(F.lit(6), previous), "int", expected)
        == expected
    )


def test_array_median_skips_nulls(spark):
    arrays = [
        [3.0],
        [4.0, 1.0],
        [9.0, None, 1.0, 2.0],
        [5.0, 5.0, 1.0, 7.0],
        [None],
        [],
    ]
    medians_df = make_df(spark, "v array<double>", zip(arrays)).select(
        "v", robust.array_median(F.col("v"))
    )
    for values, median in medians_df.collect():
        non_null_values = [value for value in values if value is not None]
        assert median == (
            statistics.median(non_null_values) if non_null_values else None
        )
