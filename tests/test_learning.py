"""Tests that models beat their baselines on held-out periods without data leakage."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalign import Warehouse
from fiscalign.definitions import prepend_definitions
from fiscalign.models import linear, seasonality
from fiscalign.plans import estimates
from fiscalign.sources.outputs import OutputFolder
from tests.inputs import (
    day,
    make_df,
    make_dirty_tables,
    make_single_company_tables,
    make_sale,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, run_sql, sample_folder

NOWCAST_CANDIDATES_SQL = """
    SELECT g.parent_merchant, g.label, g.cs_growth, e.reported_growth
    FROM period_growth g
    JOIN calendar_periods USING (parent_merchant, label)
    LEFT JOIN backtest_errors e ON e.parent_merchant = g.parent_merchant AND e.label = g.label AND method_flag = 'cs'
    WHERE merchant = 'all' AND NOT is_prelim AND cs_growth IS NOT NULL
      AND g.parent_merchant IN (SELECT parent_merchant FROM coverage)
"""
PROJECTED_QUARTERS_SQL = """
    SELECT parent_merchant, merchant, label, sum(cs_amount_all) FILTER (date < period_begin_date + 42) AS early_amount,
           sum(cs_amount_all) AS cs_amount, early_amount * (period_end_date - period_begin_date + 1) / 42 AS baseline
    FROM period_sales_rows
    WHERE NOT is_prelim AND period_end_date - period_begin_date >= 42 AND period_begin_date >= DATE '2018-07-01'
    GROUP BY parent_merchant, merchant, label, period_begin_date, period_end_date
    HAVING early_amount > 0
"""
FORECAST_WEEKS_SQL = """
    WITH weeks AS (
        SELECT tab, ceil((date - DATE '2019-01-02') / 7) AS week, sum(cs_amount) AS amount
        FROM tab_day_totals GROUP BY ALL
    ), regular AS (
        SELECT tab, coalesce(sum(amount) FILTER (week > -8), 0) / 8 AS baseline
        FROM weeks WHERE week BETWEEN -51 AND 0 GROUP BY tab HAVING count(*) >= 40
    )
    SELECT tab, DATE '2019-01-02' + 7 * week::INTEGER, coalesce(amount, 0), baseline
    FROM (SELECT *, unnest(range(1, 9)) AS week FROM regular) LEFT JOIN weeks USING (tab, week)
"""
MONTHLY_TOTALS_SQL = """
    SELECT tab, list(amount::DOUBLE ORDER BY month)
    FROM (
        SELECT tab, month(date) AS month, sum(cs_amount) AS amount, count(*) AS n_days
        FROM tab_day_totals WHERE year(date) BETWEEN 2016 AND 2018 GROUP BY ALL
    )
    GROUP BY tab HAVING sum(n_days) >= 300 AND count(*) FILTER (amount > 0) = 12
"""


def check_and_collect_estimates(result_df, source: str, sql: str) -> np.ndarray:
    """Check all but the last column (the estimate) against SQL and return the actual, estimated and baseline values."""
    rows = sorted(result_df.collect())
    expected = sorted(run_sql(source, prepend_definitions(sql))[1])
    assert [row[:-1] for row in rows] == [row[:-1] for row in expected] != []
    values = np.array(
        [
            (*row[-2:], expected_row[-1])
            for row, expected_row in zip(rows, expected, strict=True)
        ],
        dtype=float,
    )
    assert np.isfinite(values).all()
    return values.T


@pytest.fixture(scope="module")
def messy(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


def test_regression_recovers_coefficients_after_save_and_load(spark, tmp_path):
    training_df = spark.range(100).select(
        F.struct((F.col("id") / 10).alias("x"), F.lit(0.0).alias("constant")).alias(
            "features"
        ),
        F.when(F.col("id") > 5, 2 + F.col("id") * 0.3).alias("target"),
    )
    table = OutputFolder(spark, tmp_path).table("model")
    linear.save(linear.fit(training_df), table)
    assert linear.load(table) == pytest.approx(
        {"intercept": 2, "x": 3, "constant": 0}, abs=1e-3
    )


def test_nowcast_beats_panel_and_mean_baselines(spark):
    source = sample_folder()
    result_df = estimates.revenue_nowcast(spark, sample_folder())
    holdout_sql = prepend_definitions(
        f"{NOWCAST_CANDIDATES_SQL} AND report_end_date >= '2018-07-01'"
    )
    training_sql = prepend_definitions(
        f"{NOWCAST_CANDIDATES_SQL} AND report_end_date < '2018-07-01'"
    )
    assert_matches_sql(result_df.drop("predicted_growth"), source, holdout_sql)
    training_mean = np.nanmean(
        np.array([row[-1] for row in run_sql(source, training_sql)[1]], dtype=float)
    )
    panel, reported, predicted = np.array(
        [row[2:] for row in result_df.dropna().collect()]
    ).T
    assert len(reported) >= 100
    model_mae, *baseline_maes = (
        np.abs(prediction - reported).mean()
        for prediction in (predicted, panel, training_mean)
    )
    assert model_mae <= 0.8 * min(baseline_maes)


def test_nowcast_has_no_target_leakage(spark, tmp_path, messy):
    tables = make_dirty_tables()
    tables["quarter_reported"] = [
        (
            (*row[:3], row[3] and row[3] * 2)
            if row[1] in ("4Q18", "4Q2018", "1Q19", "1Q2019")
            else row
        )
        for row in tables["quarter_reported"]
    ]
    before, after = (
        estimates.revenue_nowcast(spark, source)
        .where("label LIKE '%2018'")
        .drop("reported_growth")
        .collect()
        for source in (messy, write_tables(tmp_path, **tables))
    )
    assert "4Q2018" in {row.label for row in before}
    assert np.isfinite([row.predicted_growth for row in before]).all()
    assert_same_rows(after, before)


def test_nowcast_falls_back_to_cs_growth_without_training_data(spark, messy):
    rows = estimates.revenue_nowcast(
        spark, messy, train_before=date(2000, 1, 1)
    ).collect()
    assert (
        [row.predicted_growth for row in rows] == [row.cs_growth for row in rows] != []
    )


def test_projection_beats_run_rate_baseline(spark):
    source = sample_folder()
    actual, *predictions = check_and_collect_estimates(
        estimates.quarter_end_projection(spark, source), source, PROJECTED_QUARTERS_SQL
    )
    model_error, baseline_error = (
        np.median((np.abs(prediction - actual) / actual)[actual > 0])
        for prediction in predictions
    )
    assert model_error < 0.8 * baseline_error


def test_projection_ignores_sales_after_sixth_week(spark, tmp_path):
    def get_projected_amount(scenario: str, factor: int) -> float:
        tables = make_single_company_tables(day("2019-03-06"))
        sixth_week_end = day("2018-08-05") + timedelta(41)
        tables["daily_sales"] = [
            make_sale(
                tab,
                sale_date,
                cs_amount * (factor if sale_date > sixth_week_end else 1),
            )
            for tab, sale_date, cs_amount, *_ in tables["daily_sales"]
        ]
        result_df = estimates.quarter_end_projection(
            spark, write_tables(tmp_path / scenario, **tables)
        )
        return result_df.where("label = '3Q2018'").first().projected_amount

    assert get_projected_amount("as sold", 1) == get_projected_amount("boom", 9)


def test_projection_falls_back_to_run_rate_without_training_data(spark, tmp_path):
    tables = make_single_company_tables(day("2019-03-06")) | {
        "daily_sales": [make_sale("acme_tab", day("2018-08-05"), 42)]
    }
    result_df = estimates.quarter_end_projection(
        spark, write_tables(tmp_path, **tables)
    )
    assert_same_rows(result_df, [("acme", "all", "3Q2018", 42, 42, 91.0)])


def test_forecast_beats_trailing_average_baseline(spark):
    source = sample_folder()
    actual, predicted, baseline = check_and_collect_estimates(
        estimates.weekly_sales_forecast(spark, source), source, FORECAST_WEEKS_SQL
    )
    assert np.abs(predicted - actual).sum() <= 0.75 * np.abs(baseline - actual).sum()


def test_forecast_ignores_sales_after_origin(spark, tmp_path, messy):
    historical_sales = [
        row
        for row in make_dirty_tables()["daily_sales"]
        if row[1] and row[1] <= day("2019-01-02")
    ]
    with_future, without_future = (
        estimates.weekly_sales_forecast(spark, source).drop("cs_amount").collect()
        for source in (messy, write_tables(tmp_path, daily_sales=historical_sales))
    )
    assert sorted(without_future) == sorted(with_future) != []


def test_dirty_inputs_produce_expected_rows_and_finite_estimates(at_scale, messy):
    check_and_collect_estimates(
        estimates.quarter_end_projection(at_scale, messy), messy, PROJECTED_QUARTERS_SQL
    )
    check_and_collect_estimates(
        estimates.weekly_sales_forecast(at_scale, messy), messy, FORECAST_WEEKS_SQL
    )


def test_clustering_converges_with_low_inertia(spark):
    monthly_totals = dict(
        run_sql(sample_folder(), prepend_definitions(MONTHLY_TOTALS_SQL))[1]
    )
    profiles_df = seasonality.build_seasonal_profiles(
        Warehouse(spark, sample_folder())["daily_sales"], 2016, 2018
    )
    rows = seasonality.cluster_profiles(profiles_df).collect()
    assert sorted(row.tab for row in rows) == sorted(monthly_totals)
    profiles = np.array(
        [
            np.array(monthly_totals[row.tab]) / sum(monthly_totals[row.tab])
            for row in rows
        ]
    )
    cluster_ids = np.array([row.cluster_id for row in rows])
    distances = {
        cluster_id: np.linalg.norm(
            profiles - profiles[cluster_ids == cluster_id].mean(axis=0), axis=1
        )
        for cluster_id in set(cluster_ids)
    }
    assigned_distances = np.array(
        [distances[cluster_id][index] for index, cluster_id in enumerate(cluster_ids)]
    )

    assert set(cluster_ids) <= set(range(6))
    assert [row.peak_month for row in rows] == list(profiles.argmax(axis=1) + 1)
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert (
        np.mean(assigned_distances <= np.min(list(distances.values()), axis=0)) >= 0.95
    )
    assert (assigned_distances**2).sum() <= 0.55 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def test_rare_profiles_get_separate_clusters_in_imbalanced_data(spark):
    rows = [(f"flat {n}", 1, [1 / 12] * 12) for n in range(20_000)]
    rows += [
        (
            f"peak {peak}",
            peak + 1,
            [0.45 if month == peak else 0.05 for month in range(12)],
        )
        for peak in range(5)
    ]
    profiles_df = make_df(
        spark, "tab string, peak_month int, profile array<double>", rows
    )
    clustered_df = seasonality.cluster_profiles(profiles_df)
    n_clusters, max_distance = clustered_df.selectExpr(
        "count(DISTINCT cluster_id)", "max(distance)"
    ).first()
    assert n_clusters == 6 and max_distance < 1e-9
    with pytest.raises(RuntimeError, match="did not settle"):
        seasonality.cluster_profiles(profiles_df, max_passes=1)


def test_centroid_distances_are_zero_with_fewer_profiles_than_clusters(spark):
    rows = [
        ("a", 1, [1 / 12] * 12),
        ("copy of a", 1, [1 / 12] * 12),
        ("b", 12, [0.05] * 11 + [0.45]),
    ]
    result_df = seasonality.cluster_profiles(
        make_df(spark, "tab string, peak_month int, profile array<double>", rows)
    )
    assert [row.distance for row in result_df.collect()] == pytest.approx([0, 0, 0])


def test_returns_no_clusters_when_no_tab_has_enough_days(spark, tmp_path):
    source = write_tables(
        tmp_path,
        daily_sales=[make_sale("a", date(2017, month, 1)) for month in range(1, 13)],
    )
    assert estimates.seasonality_clusters(spark, source).isEmpty()
