"""Tests for the scan, shuffle and join behavior that jobs need to scale to large, skewed inputs."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign import Settings, Warehouse
from fiscalign.cli import JOBS
from fiscalign.definitions import build_definition_query
from fiscalign.operators import joins
from fiscalign.operators.denominators import aggregate_panel_days
from fiscalign.operators.joins import MEMORY_LIMIT_SETTING, join_lookup, semi_join
from fiscalign.operators.normalization import aggregate_series_days
from fiscalign.operators.sales import PeriodMatcher
from fiscalign.plans.report_builder import ReportBuilder
from fiscalign.plans.sales import fiscal_period_sales, load_sales_inputs
from tests.inputs import (
    DECEMBER_SETTINGS,
    day,
    make_dirty_tables,
    make_single_company_tables,
    make_sale,
    write_tables,
)
from tests.support import assert_matches_sql, assert_same_rows, count_shuffled_rows


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **make_dirty_tables())


def explain_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def count_sales_scans(df: DataFrame) -> int:
    """Execute the query and count the scans of the sales amounts in its final physical plan."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return len(
        re.findall(
            r"FileScan parquet \[[^]]*cs_amount_all",
            stdout.getvalue().split("== Initial Plan ==")[0],
        )
    )


@pytest.mark.parametrize(
    ("limit", "join"),
    [(10_000_000, "BroadcastHashJoin Inner"), (0, "SortMergeJoin Inner")],
)
def test_sales_join_strategy_depends_on_measured_size_and_preserves_results(
    spark, source, limit, join
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set(MEMORY_LIMIT_SETTING, limit)
    totals_df = fiscal_period_sales(session, source)
    assert join in explain_plan(totals_df)
    assert_matches_sql(totals_df, source, build_definition_query("fiscal_period_sales"))


@pytest.mark.parametrize(
    "job", ["fiscal_period_sales", "period_growth", "window_sales", "qc_load_profile"]
)
def test_sales_are_scanned_once_without_broadcast(at_scale, source, job):
    assert count_sales_scans(JOBS[job](at_scale, source)) == 1


def with_join_memory(spark, memory_limit: int):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "0")
    session.conf.set(MEMORY_LIMIT_SETTING, memory_limit)
    return session


@pytest.mark.parametrize("job", ["fiscal_year_sales", "window_sales"])
def test_shuffles_only_aggregates_when_periods_cannot_be_broadcast(
    spark, tmp_path, job
):
    tables = make_single_company_tables(DECEMBER_SETTINGS.cutoff)
    source = write_tables(tmp_path, **tables)
    totals_df = JOBS[job](with_join_memory(spark, 500), source)
    assert count_shuffled_rows(totals_df) < len(tables["daily_sales"]) / 4
    assert assert_matches_sql(totals_df, source, build_definition_query(job)) > 0


@pytest.mark.parametrize(
    "job", ["period_growth", "window_sales", "custom_window_report"]
)
def test_preaggregation_is_exact_on_dirty_calendars(spark, source, monkeypatch, job):
    original_match = PeriodMatcher.match
    preaggregation_flags = []
    monkeypatch.setattr(
        PeriodMatcher,
        "match",
        lambda *args: preaggregation_flags.append(args[0].sums_first)
        or original_match(*args),
    )
    assert (
        assert_matches_sql(
            JOBS[job](with_join_memory(spark, 8000), source),
            source,
            build_definition_query(job),
        )
        > 0
    )
    assert preaggregation_flags == [True]


def test_daily_aggregation_does_not_shuffle_merchant_names(spark, source):
    sales_df, series_df, _ = load_sales_inputs(spark, source)
    panel_df = aggregate_panel_days(
        Warehouse(spark, source)["daily_denom"], Settings.read().panel_ids
    )
    plan_nodes = explain_plan(
        aggregate_series_days(sales_df, series_df, panel_df)
    ).split("\n\n")
    assert [
        node for node in plan_nodes if "hashpartitioning" in node and "merchant" in node
    ] == []


def test_daily_aggregation_scans_sales_once(at_scale, source):
    sales_df, series_df, _ = load_sales_inputs(at_scale, source)
    panel_df = aggregate_panel_days(
        Warehouse(at_scale, source)["daily_denom"], Settings.read().panel_ids
    )
    assert count_sales_scans(aggregate_series_days(sales_df, series_df, panel_df)) == 1


def test_crosstab_joins_sales_to_periods_once(spark, source, monkeypatch):
    original_match, calls = PeriodMatcher.match, []
    monkeypatch.setattr(
        PeriodMatcher, "match", lambda *args: calls.append(1) or original_match(*args)
    )
    JOBS["growth_crosstab"](spark, source)
    assert len(calls) == 1


def test_period_join_salts_only_skewed_tab(at_scale, tmp_path):
    rows = [make_sale("acme_tab", day("2017-03-01"), amount) for amount in range(5000)]
    rows += [make_sale(f"tab {n}", day("2017-03-01")) for n in range(100)]
    source = write_tables(
        tmp_path,
        **make_single_company_tables(day("2018-12-12")) | {"daily_sales": rows},
    )
    sales_df, series_df, periods_df = load_sales_inputs(at_scale, source)
    rows_per_partition = dict(
        PeriodMatcher(series_df, periods_df)
        .match(sales_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 5000
        and max(rows_per_partition.values()) < 3500
    )
    assert_same_rows(
        sales_df.where(joins._estimate_salt_counts(sales_df, ["tab"]) > 1)
        .select("tab")
        .distinct(),
        [("acme_tab",)],
    )


@pytest.mark.parametrize(
    ("partitions", "value"),
    [(16, "0"), (1, "id")],
    ids=["identical rows", "one input partition"],
)
def test_skewed_key_is_salted_when_lookup_cannot_be_broadcast(
    at_scale, partitions, value
):
    skewed_df = at_scale.range(0, 3200, 1, partitions).selectExpr(
        "least(id, 0) AS id", f"{value} AS value"
    )
    joined_df = join_lookup(skewed_df, at_scale.range(10), ["id"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3200
    assert max(partition_sizes) < 2400


def test_semi_join_supports_aqe_skew_handling(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = session.range(0, 20_000, 1, 8).select(
        F.least("id", F.lit(50)).alias("key"), "id"
    )
    matched_df = semi_join(skewed_df, session.range(40, 60).toDF("key"))
    assert len(matched_df.collect()) == 19_960
    assert "skew=true" in explain_plan(matched_df)


def test_report_scans_sales_once_with_column_pruning_and_date_pushdown(spark, source):
    report_df = ReportBuilder(Warehouse(spark, source), Settings.read()).build(
        ["extra_week"], ["cs"]
    )["cs", "extra_week"]
    (scan,) = (
        node
        for node in explain_plan(report_df).split("\n\n")
        if "daily_sales.parquet" in node
    )
    assert (
        "ReadSchema: struct<tab:string,date:date,cs_amount_all:decimal(20,10)>" in scan
    )
    assert "GreaterThanOrEqual(date," in scan
    assert "LessThanOrEqual(date," in scan


@pytest.mark.parametrize(
    "job",
    [
        "window_denominators",
        "period_growth",
        "growth_top_movers",
        "quarter_to_date_curve",
        "cutoff_completeness",
        "qc_load_profile",
        "coverage_weekly_changes",
        "approx_active_series",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(
    at_scale, source, job
):
    plan = explain_plan(JOBS[job](at_scale, source))
    assert [
        node
        for node in ("Cartesian", "NestedLoop", "SinglePartition", "EvalPython")
        if node in plan
    ] == []
