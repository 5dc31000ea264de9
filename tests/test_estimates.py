"""Tests for iterative and approximate algorithms against naive reference implementations."""

from __future__ import annotations

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from fiscalign.definitions import prepend_definitions
from fiscalign.models import balancing, clipping, drift
from fiscalign.operators.medians import compute_exact_summary
from fiscalign.operators.sales import aggregate_daily_totals
from fiscalign.plans import estimates, quality
from tests.inputs import FIRST_DAY, make_df, make_dirty_tables, make_sale, write_tables
from tests.support import assert_same_rows, run_sql, sample_folder


@pytest.fixture(scope="module", params=["sample", "messy"])
def source(request, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_folder()
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


def query_rows(source: str, sql: str) -> list[tuple]:
    return run_sql(source, prepend_definitions(sql))[1]


def test_median_is_exact_across_partitions_and_ties(at_scale):
    rng = random.Random(0)
    sizes = (1, 2, 3, 4, 900, 901)
    groups = {
        size: [rng.choice([0.5, rng.random(), rng.random()]) for _ in range(size)]
        for size in sizes
    }
    groups[0] = [1.0] * 400 + [3.0] * 400
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    expected = [
        (key, len(v), statistics.fmean(v), statistics.median(v))
        for key, v in groups.items()
    ]
    assert_same_rows(
        compute_exact_summary(
            make_df(at_scale, "key int, value double", rows), "key", "value"
        ),
        expected,
    )


def test_sigma_clipping_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    totals_by_tab = {
        "single": [Decimal(5)],
        "constant": [Decimal("0.1")] * 30,
        "exactly three deviations out": [Decimal("0.7")] * 17
        + [Decimal("0.4"), Decimal("1.0")],
        "heavy tail": [
            Decimal(round(rng.paretovariate(1.1), 2)).quantize(Decimal("0.01"))
            for _ in range(500)
        ],
    }
    sales = [
        make_sale(tab, FIRST_DAY + timedelta(n), amount)
        for tab in totals_by_tab
        for n, amount in enumerate(totals_by_tab[tab])
    ]
    expected = []
    for tab, totals in totals_by_tab.items():
        retained, iterations = [Fraction(total) for total in totals], 0
        while len(retained) > 1:
            mean, variance = statistics.mean(retained), statistics.variance(retained)
            inliers = [
                total for total in retained if (total - mean) ** 2 <= 9 * variance
            ]
            if inliers == retained:
                break
            retained, iterations = inliers, iterations + 1
        stddev = float(statistics.stdev(retained)) if len(retained) > 1 else None
        expected.append(
            (
                tab,
                len(totals),
                len(retained),
                iterations,
                float(statistics.mean(retained)),
                stddev,
            )
        )
    incomplete_sales = [
        make_sale(None, FIRST_DAY),
        make_sale("single", None),
        make_sale("no amounts", FIRST_DAY, None),
    ]
    assert_same_rows(
        clipping.compute_clipped_baseline(
            aggregate_daily_totals(
                make_df(spark, "daily_sales", sales + incomplete_sales)
            )
        ),
        expected,
    )


def test_drift_index_matches_converged_alternating_means_with_disconnected_months(
    at_scale,
):
    rng = random.Random(0)
    spans = [range(1, 6)] * 12 + [range(7, 11)] * 5 + [range(12, 13)]
    months_by_tab = {
        f"t{n}": rng.sample(span, min(3, len(span))) for n, span in enumerate(spans)
    }
    sales_pdf = pd.DataFrame(
        [
            (tab, month, rng.randrange(1, 500) * month)
            for tab in months_by_tab
            for month in months_by_tab[tab]
        ],
        columns=["tab", "month", "amount"],
    )
    log_amounts = np.log(sales_pdf.amount)
    month_effect = pd.Series(0.0, sales_pdf.index)
    for _ in range(300):
        tab_effect = (
            (log_amounts - month_effect).groupby(sales_pdf.tab).transform("mean")
        )
        month_effect = (
            (log_amounts - tab_effect).groupby(sales_pdf.month).transform("mean")
        )
    month_stats = month_effect.groupby(sales_pdf.month).agg(["size", "first"])
    drift_index = np.exp(month_stats["first"] - month_stats["first"].mean())
    expected = [
        (date(2018, month, 1), month_stats["size"][month], drift_index[month])
        for month in month_stats.index
    ]

    sales = [
        make_sale(tab, date(2018, month, 9), amount)
        for tab, month, amount in sales_pdf.itertuples(index=False)
    ]
    sales += [
        make_sale("t0", date(2018, 6, 1), -1),
        make_sale("t1", date(2018, 6, 1), None),
        make_sale(None, date(2018, 6, 1)),
    ]
    assert_same_rows(
        drift.compute_drift_index(make_df(at_scale, "daily_sales", sales)), expected
    )


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_balancing_matches_naive_iterative_proportional_fitting(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    rows = [
        (
            parent,
            merchant,
            f"{quarter}Q2018",
            rng.choice([rng.randrange(1, 900)] * 6 + [0, -5]),
        )
        for parent, n_brands in (("small", 3), ("large", 12))
        for merchant in ["all", *(f"brand {n}" for n in range(n_brands))]
        for quarter in (1, 2, 3, 4)
        if (merchant, quarter) != ("all", 4)
    ]
    positive_pdf = pd.DataFrame(
        rows, columns=["parent", "merchant", "label", "amount"]
    ).query("amount > 0")
    targets_pdf = (
        positive_pdf.query("merchant == 'all'")
        .drop(columns="merchant")
        .rename(columns={"amount": "target"})
    )
    expected = []
    for _, group_pdf in (
        positive_pdf.query("merchant != 'all'").merge(targets_pdf).groupby("parent")
    ):
        shares = (
            group_pdf.groupby("merchant").amount.transform("sum")
            / group_pdf.amount.sum()
        )
        brand_targets = shares * group_pdf.drop_duplicates("label").target.sum()
        fitted = group_pdf.amount
        for _ in range(10):
            fitted = (
                fitted
                * brand_targets
                / fitted.groupby(group_pdf.merchant).transform("sum")
            )
            fitted = (
                fitted
                * group_pdf.target
                / fitted.groupby(group_pdf.label).transform("sum")
            )
        expected += group_pdf.assign(target=fitted).itertuples(index=False)

    schema = "parent_merchant string, merchant string, label string, cs_amount bigint"
    assert_same_rows(balancing.balance_brands(make_df(spark, schema, rows)), expected)


def test_bootstrap_bounds_approximate_reference_percentiles_and_are_deterministic(
    spark, at_scale, source
):
    totals = defaultdict(list)
    positive_days_sql = """
        SELECT parent_merchant, label, sum(cs_amount_all)::DOUBLE FROM period_sales_rows
        WHERE merchant = 'all' AND NOT is_prelim GROUP BY parent_merchant, label, date HAVING sum(cs_amount_all) > 0
        ORDER BY date
    """
    for parent, label, amount in query_rows(source, positive_days_sql):
        totals[parent, label].append(amount)
    yoy_pairs = {
        key: (current, totals.get((key[0], f"{key[1][:2]}{int(key[1][2:]) - 1}"), []))
        for key, current in totals.items()
    }

    result = estimates.growth_bootstrap_interval(spark, source).collect()
    assert (
        {row[:2] for row in result}
        == {key for key, pair in yoy_pairs.items() if min(map(len, pair)) >= 20}
        != set()
    )
    rng, n_mismatches = np.random.default_rng(1), 0
    for row in sorted(result):
        current, previous = yoy_pairs[row[:2]]
        assert row.growth == pytest.approx(sum(current) / sum(previous) - 1)
        replicates = (
            rng.choice(current, (5000, len(current))).sum(axis=1)
            / rng.choice(previous, (5000, len(previous))).sum(axis=1)
            - 1
        )
        low_rank = np.mean(replicates < row.growth_low)
        high_rank = np.mean(replicates < row.growth_high)
        n_mismatches += not (0.02 <= low_rank <= 0.09 and 0.91 <= high_rank <= 0.98)
    assert n_mismatches <= len(result) // 100
    assert_same_rows(estimates.growth_bootstrap_interval(at_scale, source), result)


def test_approx_quantiles_are_within_one_percent_of_exact_rank(spark, source):
    sql = """
        SELECT tab, list_sort(list(cs_amount_all)) FROM daily_sales
        WHERE tab IS NOT NULL AND cs_amount_all IS NOT NULL GROUP BY tab
    """
    amounts = {
        tab: [float(value) for value in values]
        for tab, values in query_rows(source, sql)
    }
    result = quality.approx_amount_quantiles(spark, source).collect()
    assert {row.tab: row.n_values for row in result} == {
        tab: len(values) for tab, values in amounts.items()
    }
    for tab, n_values, *quantiles in result:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                bisect_left(amounts[tab], estimate)
                <= (probability + 0.01) * n_values + 1
            )
            assert (
                bisect_right(amounts[tab], estimate)
                >= (probability - 0.01) * n_values - 1
            )


def test_approx_distinct_counts_are_within_five_percent(spark, source):
    exact_counts_sql = """
        WITH keyed AS (
            SELECT *, date + ((10 - isodow(date)) % 7)::INTEGER AS week_end
            FROM daily_sales WHERE tab IS NOT NULL AND date IS NOT NULL
        )
        SELECT week_end, count(*), count(DISTINCT tab), count(DISTINCT (tab, market_id)),
               (SELECT count(DISTINCT tab) FROM keyed WHERE date BETWEEN week.week_end - 90 AND week.week_end)
        FROM keyed week GROUP BY week_end ORDER BY week_end
    """
    weekly_counts = sorted(quality.approx_active_series(spark, source).collect())
    for row, expected in zip(
        weekly_counts, query_rows(source, exact_counts_sql), strict=True
    ):
        assert row[:2] == expected[:2]
        assert row[2:] == pytest.approx(expected[2:], rel=0.05)
