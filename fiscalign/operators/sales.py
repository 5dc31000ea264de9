"""Map sales rows, which are keyed only by *tab*, to series and fiscal periods.

A sales row is counted once for every report-options row of its tab, and in every period of that company that
contains its date.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalign.functions.amounts import multiply_amount, total
from fiscalign.functions.dates import day_bucket
from fiscalign.functions.labels import parse_label
from fiscalign.functions.names import (
    COMPANY_TOTAL,
    PARENT_COL,
    SERIES_KEY,
    canonical_name,
)
from fiscalign.operators.joins import (
    fits_in_memory,
    join_lookup,
    join_date_ranges,
    semi_join,
    estimate_size_in_bytes,
    split_into_blocks,
)
from fiscalign.operators.stretches import DateSegments
from fiscalign.sources.scratch import materialize

# The two panel sales measures, as a mapping from aggregate column to source column.
MEASURES = {"cs_amount": "cs_amount_all", "index_amount": "index_blended_amount_all"}
PERIOD_COLUMNS = ("label", "period_begin_date", "period_end_date", "days")


def normalize_options(options: DataFrame) -> DataFrame:
    """Normalize company and brand names in the report options to match the calendars."""
    return options.withColumns({name: canonical_name(name) for name in SERIES_KEY})


def map_tabs_to_series(options: DataFrame) -> DataFrame:
    """Map each tab to its series. Duplicate options rows become a weight, ``copies``, to avoid join fan-out."""
    normalized = normalize_options(options).dropna(subset=["tab", *SERIES_KEY])
    return normalized.groupBy("tab", *SERIES_KEY).agg(F.count("*").alias("copies"))


def filter_company_totals(series: DataFrame) -> DataFrame:
    """Keep only the company totals supplied in the input."""
    return series.where(F.col("merchant") == COMPANY_TOTAL)


def stage_daily_sales(
    sales: DataFrame, options: DataFrame, companies: DataFrame
) -> DataFrame:
    """Add company and brand to the sales rows of ``companies``, emitting one row per matching options row."""
    series_lookup = semi_join(
        normalize_options(options).select("tab", *SERIES_KEY),
        companies.select(PARENT_COL),
    )
    return join_lookup(sales, series_lookup, ["tab"]).select(
        *SERIES_KEY, *sales.columns
    )


def get_staged_series(options: DataFrame) -> DataFrame:
    """Like ``map_tabs_to_series``, but for staged sales, which already include series keys and duplicate rows."""
    return (
        map_tabs_to_series(options)
        .select(*SERIES_KEY)
        .distinct()
        .withColumn("copies", F.lit(1))
    )


def aggregate_daily_totals(sales: DataFrame) -> DataFrame:
    """Sum cs sales to at most one row per tab and date, ignoring rows with a null tab, date or amount."""
    valid_sales = sales.dropna(subset=["tab", "date", "cs_amount_all"])
    return valid_sales.groupBy("tab", "date").agg(
        total("cs_amount_all").alias("cs_amount")
    )


class PeriodMatcher:
    """Assigns sales to series and periods in one join.

    Series and periods are joined first, which keeps the large sales table out of the join on company. The resulting
    lookup grows with the data, so its size determines the join strategy. If it can be broadcast, sales rows are
    matched without a shuffle. Otherwise they are pre-aggregated map-side between the ``cuts``, and only the partial
    sums are shuffled. If that is not possible either, the rows are shuffled once, with skewed tabs salted.

    Args:
        series: Output of ``map_tabs_to_series`` for raw sales, or ``get_staged_series`` for staged sales.
        periods: Calendar periods, unique by company and label.
        carry: Period columns to pass through in addition to ``PERIOD_COLUMNS``.
        date_offsets: Days to add to a period's start and end dates when matching.
        cuts: For callers that do not need daily granularity: an array of segment start dates within a period, or an
            empty array for whole periods. A matched ``date`` may then represent other days in its segment as well.
    """

    def __init__(
        self,
        series: DataFrame,
        periods: DataFrame,
        carry: Sequence[str] = (),
        date_offsets: tuple[int, int] = (0, 0),
        cuts: Column | None = None,
    ):
        self.keys = [*SERIES_KEY, *PERIOD_COLUMNS, *carry]
        self._on = ["tab"] if "tab" in series.columns else list(SERIES_KEY)
        self._first = F.date_add("period_begin_date", date_offsets[0])
        self._last = F.date_add("period_end_date", date_offsets[1])
        self._cuts = cuts
        self._spans = materialize(
            join_lookup(
                series,
                periods.select(PARENT_COL, *PERIOD_COLUMNS, *carry),
                [PARENT_COL],
            )
        )
        self._blocks = split_into_blocks(self._spans, self._first, self._last)
        stat_exprs = [
            estimate_size_in_bytes(self._blocks),
            F.unix_date(F.min(self._first)),
            F.unix_date(F.max(self._last)),
        ]
        size_bytes, *self._day_range = (
            stat or 0 for stat in self._blocks.agg(*stat_exprs).collect()[0]
        )
        self._is_small = fits_in_memory(series.sparkSession, size_bytes)

    def match(
        self, sales: DataFrame, by: Sequence[str] = (), summed: bool = False
    ) -> DataFrame:
        """Join sales to series and periods, for aggregation by ``keys``, ``by`` and columns derived from ``date``.

        Each result row represents ``n_rows`` sales rows and holds their sum for each of the ``MEASURES`` in ``sales``.
        ``summed`` forces pre-aggregation between the ``cuts`` regardless of size, which limits the rows per tab.
        """
        # Literal date bounds are pushed down to the scan; a range join condition is not.
        min_date, max_date = (
            F.date_from_unix_date(F.lit(day)) for day in self._day_range
        )
        partials = to_partial_totals(
            sales.where(F.col("date").between(min_date, max_date)),
            *self._on,
            "date",
            *by,
        )
        if summed := summed or self.sums_first:
            by_segment = self._stretches.number(partials).groupBy(
                *self._on, *by, "stretch"
            )
            partials = by_segment.agg(
                F.min("date").alias("date"), *build_measure_aggregates(partials)
            ).drop("stretch")
        blocks = F.broadcast(self._blocks) if self._is_small else self._blocks
        use_salting = not (self._is_small or summed)
        return weight_by_copies(
            join_date_ranges(
                partials, blocks, self._first, self._last, self._on, use_salting
            )
        )

    @property
    def sums_first(self) -> bool:
        """Whether ``match`` pre-aggregates sales between the ``cuts`` even when ``summed`` is false."""
        return (
            not self._is_small and self._cuts is not None and self._stretches.is_small
        )

    @cached_property
    def _stretches(self) -> DateSegments:
        return DateSegments(
            self._spans,
            self._on,
            F.concat(F.array(self._first, F.date_add(self._last, 1)), self._cuts),
        )


def to_partial_totals(sales: DataFrame, *keys: Column | str) -> DataFrame:
    """Project each sales row to a partial total: ``keys``, an ``n_rows`` of 1 and the aliased ``MEASURES``."""
    measures = (
        F.col(column).alias(name)
        for name, column in MEASURES.items()
        if column in sales.columns
    )
    return sales.select(*keys, F.lit(1).alias("n_rows"), *measures)


def weight_by_copies(totals: DataFrame) -> DataFrame:
    """Multiply ``n_rows`` and the measures by ``copies``, the number of matching options rows."""
    copies = F.col("copies")
    amounts = {
        name: multiply_amount(F.col(name), copies)
        for name in MEASURES
        if name in totals.columns
    }
    return totals.withColumns({"n_rows": F.col("n_rows") * copies, **amounts})


def build_measure_aggregates(df: DataFrame) -> list[Column]:
    """Build sum expressions for ``n_rows`` and each of the ``MEASURES`` present in ``df``."""
    return [
        F.sum("n_rows").alias("n_rows"),
        *(total(name).alias(name) for name in MEASURES if name in df.columns),
    ]


def add_up(totals: DataFrame) -> DataFrame:
    """Sum partial totals, grouping by every column except ``n_rows`` and the measures."""
    keys = [
        name for name in totals.columns if name != "n_rows" and name not in MEASURES
    ]
    return (
        totals.groupBy(*keys)
        .agg(*build_measure_aggregates(totals))
        .select(*totals.columns)
    )


def aggregate_period_totals(
    sales: DataFrame, series: DataFrame, periods: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the row count and both measures for every series and period with at least one sales row."""
    matcher = PeriodMatcher(series, periods, carry, cuts=F.array())
    matched = matcher.match(sales)
    return (
        matched.groupBy(*matcher.keys)
        .agg(*build_measure_aggregates(matched))
        .withColumns(parse_label())
    )


def aggregate_period_totals_with_dates(
    sales: DataFrame, series: DataFrame, periods: DataFrame
) -> DataFrame:
    """Like ``aggregate_period_totals``, but with ``n_dates``, the number of distinct dates with sales.

    Dates are tracked in 64-bit bitmaps, because a distinct count would shuffle one row per series and day.
    """
    matcher = PeriodMatcher(series, periods)
    matched = matcher.match(sales)
    sum_exprs = build_measure_aggregates(matched)
    date_bit = F.expr("shiftleft(1L, pmod(unix_date(date), 64))")
    buckets = matched.groupBy(*matcher.keys, day_bucket("date", 64)).agg(
        *sum_exprs, F.bit_or(date_bit).alias("dates")
    )
    return buckets.groupBy(*matcher.keys).agg(
        *sum_exprs, F.sum(F.bit_count("dates")).alias("n_dates")
    )
