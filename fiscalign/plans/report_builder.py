"""Build the twelve reports from the input tables: six report kinds, each for the cs and index methods."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.labels import shift_label, to_full_quarter_label
from fiscalign.functions.names import PARENT_COL, PERIOD_KEY
from fiscalign.operators import reports, windows
from fiscalign.operators.backtest import get_listed_quarters
from fiscalign.operators.denominators import (
    pair_denominators,
    aggregate_panel_days,
    window_denominators,
)
from fiscalign.operators.extra_weeks import detected_quarters, mark_extra_weeks
from fiscalign.operators.joins import semi_join
from fiscalign.operators.periods import get_valid_periods
from fiscalign.operators.sales import MEASURES, get_staged_series, map_tabs_to_series
from fiscalign.operators.windows import Scenario, WindowSales
from fiscalign.plans.parallel import in_parallel
from fiscalign.settings import Settings
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import Warehouse

# The scenarios required by each report kind.
REPORT_SCENARIOS = {
    "extra_week": (windows.EXTRA_WEEK,),
    "calendar_shift": (windows.CALENDAR_SHIFT, windows.LAPPING),
    "ratio": (windows.RATIO,),
    "prelim": (windows.PRELIM_SHIFT,),
    "lapping": (windows.LAPPING,),
    "prelim_final": (windows.PRELIM_SHIFT, windows.RATIO),
}


class ReportBuilder:
    """Builds any subset of the reports in a single scan of the sales data, reading only the required inputs.

    If provided, ``calendar`` overrides the warehouse's calendar table.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        settings: Settings | None,
        calendar: DataFrame | None = None,
    ):
        self.warehouse = warehouse
        self.settings = Settings.of(settings)
        self.calendar = warehouse["fiscal_calendar"] if calendar is None else calendar

    @cached_property
    def options(self) -> DataFrame:
        return self.warehouse["report_options"]

    @cached_property
    def marked(self) -> DataFrame:
        """The periods of companies with an extra week, materialized because nearly every step reads them."""
        return materialize(
            mark_extra_weeks(
                get_valid_periods(self.calendar), self.warehouse["coverage"]
            )
        )

    def build(
        self,
        kinds: Sequence[str] = tuple(REPORT_SCENARIOS),
        methods: Sequence[str] = reports.METHODS,
        staged: DataFrame | None = None,
        totals: DataFrame | None = None,
    ) -> dict[tuple[str, str], DataFrame]:
        """Build reports keyed by ``(method, kind)`` from warehouse sales, ``staged`` sales or window ``totals``."""
        scenarios = get_report_scenarios(kinds)
        marked_periods = self.marked

        def build_sales_pairs() -> DataFrame:
            if totals is not None:
                return reports.pair_years(totals, self.options)
            if staged is None:
                sales = self.warehouse["daily_sales"]
                series = map_tabs_to_series(self.options)
            else:
                sales = staged
                series = get_staged_series(self.options)
            unused_cols = (
                MEASURES[f"{method}_amount"]
                for method in reports.METHODS
                if method not in methods
            )
            return reports.pair_years(
                WindowSales(series, marked_periods, scenarios).totals(
                    sales.drop(*unused_cols)
                ),
                self.options,
            )

        def build_denominator_pairs() -> DataFrame:
            return materialize(pair_denominators(self.denominators(scenarios)))

        if "index" in methods:
            pairs = reports.with_denominators(
                *in_parallel(
                    self.warehouse.spark, build_sales_pairs, build_denominator_pairs
                )
            )
        else:
            pairs = build_sales_pairs()
        if len(scenarios) * len(methods) > 1:
            pairs = materialize(pairs)
        rows_by_method = {
            method: reports.build_report_rows(pairs, method) for method in methods
        }
        return {
            (method, kind): self.finish(rows_by_method[method], kind, method)
            for method in methods
            for kind in kinds
        }

    def window_sales(
        self, scenarios: Sequence[Scenario] = windows.SCENARIOS
    ) -> WindowSales:
        return WindowSales(map_tabs_to_series(self.options), self.marked, scenarios)

    def denominators(
        self, scenarios: Sequence[Scenario] = windows.SCENARIOS
    ) -> DataFrame:
        panel_days = aggregate_panel_days(
            self.warehouse["daily_denom"], self.settings.panel_ids
        )
        return window_denominators(
            panel_days, windows.adjust_windows(self.marked, scenarios)
        )

    def finish(self, df: DataFrame, kind: str, method: str) -> DataFrame:
        """Apply a report kind's rules to the ``build_report_rows`` output for its scenarios."""
        scenario_rows = df.where(F.col("scenario") == kind).drop("scenario")
        follows_long_quarter = F.col("days") == self.settings.long_quarter_days
        match kind:
            case "extra_week":
                return scenario_rows
            case "lapping":
                return scenario_rows.where(follows_long_quarter)
            case "calendar_shift":
                shifted = scenario_rows.where(~follows_long_quarter)
                lapping = self.finish(df, "lapping", method)
                merged = reports.merge_lapping(
                    shifted, lapping, detected_quarters(self.marked)
                )
                suppressions = (
                    self.settings.suppressed_labels,
                    self.settings.suppressed_periods,
                )
                return reports.suppress_periods(merged, lapping, *suppressions)
            case "ratio":
                return reports.filter_next_year_listed(
                    scenario_rows, self._listed, "current_label"
                )
            case "prelim":
                return reports.filter_next_year_listed(
                    scenario_rows, self._listed, "previous_label"
                )
            case "prelim_final":
                prelim = self.finish(df, "prelim", method)
                ratios = self.finish(df, "ratio", method)
                return reports.attach_ratios(prelim, ratios, method)
        raise ValueError(f"unknown kind of report: {kind}")

    @cached_property
    def _listed(self) -> DataFrame:
        """The listed quarters that lap a ratio or prelim report period, materialized for reuse in six joins."""
        lapped = self.marked.where(
            F.expr(windows.RATIO.periods) | F.expr(windows.PRELIM_SHIFT.periods)
        )
        lapping = lapped.select(
            PARENT_COL, shift_label(to_full_quarter_label("label"), 1).alias("label")
        )
        return materialize(
            semi_join(
                get_listed_quarters(self.warehouse["quarter_reported"]).select(
                    *PERIOD_KEY
                ),
                lapping,
            )
        )


def get_report_scenarios(kinds: Sequence[str]) -> list[Scenario]:
    """Return the distinct scenarios required by the given report kinds."""
    return list(
        dict.fromkeys(scenario for kind in kinds for scenario in REPORT_SCENARIOS[kind])
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
