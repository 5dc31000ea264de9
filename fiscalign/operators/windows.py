"""Aggregate sales over a period's original (*raw*) window and its *adjusted* window, shifted or trimmed by a week."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import total
from fiscalign.functions.dates import DAYS_PER_WEEK
from fiscalign.functions.labels import parse_label
from fiscalign.functions.literals import nested_literal
from fiscalign.functions.names import SERIES_KEY
from fiscalign.operators.extra_weeks import has_min_period_length
from fiscalign.operators.sales import MEASURES, PeriodMatcher, add_up

RAW_WINDOW = ("period_begin_date", "period_end_date")
ADJUSTED_WINDOW = ("begin_date_adjusted", "end_date_final")


@dataclass(frozen=True)
class Scenario:
    """A window adjustment: a SQL predicate that selects periods, and day offsets for their start and end dates.

    The same offsets apply to both years of a comparison.
    """

    name: str
    periods: str
    begin_offset: int
    end_offset: int


EXTRA_WEEK = Scenario("extra_week", "in_extra_week_pair", 0, -DAYS_PER_WEEK)
RATIO = Scenario("ratio", "in_extra_week_pair", DAYS_PER_WEEK, 0)
CALENDAR_SHIFT = Scenario(
    "calendar_shift", "in_shifted_pair", DAYS_PER_WEEK, DAYS_PER_WEEK
)
LAPPING = Scenario("lapping", "in_shifted_pair", DAYS_PER_WEEK, 0)
PRELIM_SHIFT = Scenario("prelim", "in_prelim_series", DAYS_PER_WEEK, DAYS_PER_WEEK)
SCENARIOS = (EXTRA_WEEK, RATIO, CALENDAR_SHIFT, LAPPING, PRELIM_SHIFT)


def adjust_windows(
    periods: DataFrame, scenarios: Sequence[Scenario] = SCENARIOS
) -> DataFrame:
    """Return one row per ``scenario`` and matching period of at least two weeks. ``days`` remains the raw length."""
    return _explode_scenarios(
        _select_scenario_periods(periods, scenarios), scenarios
    ).withColumns(
        {
            "days_left": F.col("report_days") - F.col("days"),
            "report_end_date_adjusted": F.date_add("report_end_date", "end_offset"),
        }
    )


class WindowSales:
    """Aggregates sales over the raw and adjusted windows of several scenarios in a single pass.

    The windows of a period overlap almost entirely, so the period is split into *segments* at every window
    boundary. Each sales row is aggregated into one segment, and the segments are then rolled up into windows.
    Segment totals are additive across loads, which the streaming report relies on.
    With ``all_periods``, segments are also produced for periods that match no scenario.
    """

    def __init__(
        self,
        series: DataFrame,
        periods: DataFrame,
        scenarios: Sequence[Scenario] = SCENARIOS,
        all_periods: bool = False,
    ):
        self._scenarios = scenarios
        begin_offsets = sorted({0, *(scenario.begin_offset for scenario in scenarios)})
        end_offsets = sorted({0, *(scenario.end_offset for scenario in scenarios)})
        self._edges = [
            F.date_add("period_begin_date", offset) for offset in begin_offsets
        ]
        self._edges += [
            F.date_add("period_end_date", offset + 1) for offset in end_offsets
        ]
        selected = _select_scenario_periods(periods, scenarios, all_periods)
        date_offsets = (begin_offsets[0], end_offsets[-1])
        self._matcher = PeriodMatcher(
            series, selected, ["scenario_bits"], date_offsets, F.array(*self._edges)
        )

    def totals(self, sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Compute the raw and ``_adjusted`` total of each measure per scenario, series, period and ``group_cols``.

        A period is included only if both windows contain a sales row; missing totals are not zero-filled.
        """
        return self.combine(
            self._parts(sales, group_cols)
            if self._matcher.sums_first
            else self.segments(sales, group_cols)
        )

    def segments(self, sales: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
        """Aggregate sales per series, period and ``segment``, which is identified by its start date."""
        return add_up(self._parts(sales, group_cols))

    def unadjusted(self, segments: DataFrame) -> DataFrame:
        """Roll up ``segments`` into totals over each period's raw window."""
        raw_segments = segments.where(F.col("segment").between(*map(F.col, RAW_WINDOW)))
        return add_up(raw_segments.drop("segment", "scenario_bits")).withColumns(
            parse_label()
        )

    def combine(self, segments: DataFrame) -> DataFrame:
        """Roll up ``segments`` into the raw and adjusted window totals returned by ``totals``."""
        measures = [name for name in MEASURES if name in segments.columns]
        keys = [
            name
            for name in segments.columns
            if name not in {"scenario_bits", "segment", "n_rows", *measures}
        ]
        label_parts = parse_label()
        in_raw, in_adjusted = (
            F.expr(f"segment BETWEEN {start_col} AND {end_col}")
            for start_col, end_col in (RAW_WINDOW, ADJUSTED_WINDOW)
        )
        # Both this aggregation and the downstream year-over-year pairing reuse this partitioning.
        partitioned = segments.withColumns(label_parts).repartition(
            *SERIES_KEY, "fiscal_quarter"
        )
        return (
            _explode_scenarios(partitioned, self._scenarios)
            .groupBy("scenario", *keys, *label_parts, *ADJUSTED_WINDOW)
            .agg(
                *(total(F.when(in_raw, F.col(name))).alias(name) for name in measures),
                *(
                    total(F.when(in_adjusted, F.col(name))).alias(f"{name}_adjusted")
                    for name in measures
                ),
                (F.bool_or(in_raw) & F.bool_or(in_adjusted)).alias("has_rows"),
            )
            .where("has_rows")
            .drop("has_rows")
        )

    def _parts(self, sales: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return partial totals with the same columns as ``segments``."""
        segment = F.greatest(
            *(F.when(boundary <= F.col("date"), boundary) for boundary in self._edges)
        )
        matched = self._matcher.match(sales, group_cols)
        measures = (name for name in MEASURES if name in matched.columns)
        return matched.select(
            *self._matcher.keys,
            *group_cols,
            segment.alias("segment"),
            "n_rows",
            *measures,
        )


def _select_scenario_periods(
    periods: DataFrame, scenarios: Sequence[Scenario], all_periods: bool = False
) -> DataFrame:
    """Select periods matching any scenario. Bit ``i`` of ``scenario_bits`` is set if scenario ``i`` applies."""
    bitmask = sum(
        F.when(F.expr(scenario.periods), 1 << i).otherwise(0)
        for i, scenario in enumerate(scenarios)
    )
    flagged = periods.withColumn(
        "scenario_bits", F.when(has_min_period_length(), bitmask).otherwise(0)
    )
    return flagged if all_periods else flagged.where("scenario_bits > 0")


def _explode_scenarios(df: DataFrame, scenarios: Sequence[Scenario]) -> DataFrame:
    """Explode each row into one row per scenario set in ``scenario_bits``, adding the adjusted window."""
    scenario_array = nested_literal(
        [
            {"bit": bit, "scenario": scenario.name, **asdict(scenario)}
            for bit, scenario in enumerate(scenarios)
        ],
        "array<struct<bit int, scenario string, begin_offset int, end_offset int>>",
    )
    exploded = df.select("*", F.inline(scenario_array)).where(
        "getbit(scenario_bits, bit) = 1"
    )
    return exploded.drop("scenario_bits", "bit").withColumns(
        {
            "begin_date_adjusted": F.date_add("period_begin_date", "begin_offset"),
            "end_date_final": F.date_add("period_end_date", "end_offset"),
        }
    )
