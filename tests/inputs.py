"""Builders for test input tables. All names and figures are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fiscalign import Settings
from fiscalign.sources.schemas import INPUT_SCHEMAS

FIRST_DAY = date(2016, 1, 31)
DECEMBER_SETTINGS = Settings(run_date=date(2018, 12, 14), panel_ids=(1,))


def day(iso_date: str) -> date:
    return date.fromisoformat(iso_date)


def days(start_date: date, end_date: date) -> list[date]:
    return [start_date + timedelta(n) for n in range((end_date - start_date).days + 1)]


def make_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from ``rows``. ``schema`` is a StructType, an input table name or a DDL string."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables as Parquet to a warehouse directory and return its path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[name], rows), folder / f"{name}.parquet"
        )
    return str(folder)


def append_input_file(source: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Add a Parquet file to an input table's directory."""
    table_dir = source / f"{name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[name], rows),
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
    )


def make_quarters(
    parent: str = "acme",
    first_day: date = FIRST_DAY,
    first_year: int = 2016,
    years: int = 4,
    lengths: Sequence[int] = (91, 91, 91, 91),
    long: str | None = "4Q2017",
) -> list[tuple]:
    """Build a typed schedule of contiguous quarters, where the quarter labeled ``long`` has an extra week."""
    rows, begin = [], first_day
    for year in range(first_year, first_year + years):
        for quarter, base_length in enumerate(lengths, start=1):
            label = f"{quarter}Q{year}"
            length = base_length + 7 * (label == long)
            end = begin + timedelta(length - 1)
            rows.append(
                (parent, label, begin, end, f"{quarter}Q", length, begin, end, length)
            )
            begin = end + timedelta(1)
    return rows


def date_in_quarter(label: str, day_of_quarter: int = 1) -> date:
    """Return the date of a quarter's 1-based ``day_of_quarter`` in the default ``make_quarters`` schedule."""
    return next(
        begin for _, name, begin, *_ in make_quarters() if name == label
    ) + timedelta(day_of_quarter - 1)


def option(
    tab: str | None, parent: str | None = "acme", merchant: str | None = "all"
) -> tuple:
    return tab, parent, merchant, 1, f"{parent} {merchant}", "standard"


def to_raw_schedule(schedule: Iterable[Sequence]) -> list[tuple]:
    """Convert typed schedule rows to strings, as in the manually maintained file."""
    return [tuple(str(value) for value in row) for row in schedule]


def make_calendar_rows(schedule: Sequence[tuple], cutoff: date) -> list[tuple]:
    """Build the calendar rows for one company whose schedule has no gaps or overlaps."""
    rows = [row for row in schedule if row[3] <= cutoff]
    elapsed = cutoff - schedule[len(rows)][2]
    for parent, label, begin, _, series, _, *report_fields in (
        schedule[len(rows)],
        schedule[len(rows) - 4],
    ):
        rows.append(
            (
                parent,
                f"Prelim{label}",
                begin,
                begin + elapsed,
                f"Prelim{series}",
                elapsed.days + 1,
                *report_fields,
            )
        )
    return [(parent, None, *rest) for parent, *rest in rows]


def make_sale(
    tab: str | None,
    sale_date: date | None,
    amount: object = 1,
    market: int = 1,
    loaded: datetime | None = None,
) -> tuple:
    """Build a sales row whose index amount is twice its cs amount. ``loaded`` defaults to the next morning."""
    cs_amount = None if amount is None else Decimal(str(amount))
    loaded = loaded or datetime.combine(
        (sale_date or FIRST_DAY) + timedelta(1), time(6)
    )
    return tab, sale_date, cs_amount, cs_amount and 2 * cs_amount, market, loaded


def make_single_company_tables(
    cutoff: date, schedule: Sequence[tuple] | None = None
) -> dict[str, list[tuple]]:
    """Build inputs for one company with daily cs sales of 1, 2, 3, ... in a panel of 10 transactions per day."""
    schedule = schedule or make_quarters()
    dates = days(schedule[0][2], schedule[-1][3])
    panel_counts = [
        (1, None, None, 10),
        (2, None, None, 99),
        (1, "card", None, 99),
        (1, None, "low", 99),
        (1, "", None, 99),
    ]
    return {
        "fiscal_schedule": to_raw_schedule(schedule),
        "fiscal_calendar": make_calendar_rows(schedule, cutoff),
        "daily_sales": [
            make_sale("acme_tab", sale_date, n)
            for n, sale_date in enumerate(dates, start=1)
        ],
        "report_options": [("acme_tab", "acme_adjusted", "all", 1, "Acme", "standard")],
        "daily_denom": [
            (panel_date, *key, Decimal(count))
            for panel_date in dates
            for *key, count in panel_counts
        ],
        "coverage": [("acme",)],
        "quarter_reported": [("acme", "4Q18", None, None)],
    }


def make_dirty_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate dirty data for every input: nulls, duplicates, conflicts, special characters and one skewed tab."""
    rng = random.Random(seed)
    parents = [
        "quillobar_grill",
        "a|b",
        'say "hi"',
        " café ",
        "#1\nline",
        "商店\\",
        "😀",
        "￮",
    ]
    dates = days(date(2016, 1, 1), date(2019, 3, 13))
    tables: dict[str, list[tuple]] = {name: [] for name in INPUT_SCHEMAS}

    def random_amount() -> Decimal:
        multiplier = rng.choices([1, 0, -1, 40], [90, 2, 5, 3])[0]
        return Decimal(multiplier * rng.randrange(10**12, 10**13)).scaleb(-10)

    def random_timestamp(sale_date: date) -> datetime:
        delay_days = rng.choices([1, 2, 9, 28, 29, -3], [80, 10, 4, 2, 2, 2])[0]
        return datetime.combine(sale_date + timedelta(delay_days), time(2, 30))

    for parent_idx, parent in enumerate(parents):
        schedule = make_quarters(
            parent,
            date(2015, 2, 1) - timedelta(17 * parent_idx),
            first_year=2015,
            years=6,
            lengths=(112, 84, 84, 84) if parent_idx == 3 else (91, 91, 91, 91),
            long=["4Q2017", "1Q2018", "1Q2018", "4Q2017", "4Q2018"][parent_idx % 5],
        )
        tables["fiscal_calendar"] += make_calendar_rows(schedule, date(2019, 3, 6))
        dirty_schedule = {
            5: schedule[:16],
            6: schedule[14:],
            7: schedule[:17] + schedule[18:],
        }.get(parent_idx, schedule)
        if parent_idx in (1, 2):
            dirty_schedule[17] = (
                *dirty_schedule[17][:2],
                date(2019, 3, 1),
                *dirty_schedule[17][3:],
            )
        tables["fiscal_schedule"] += to_raw_schedule(dirty_schedule)
        tables["coverage"] += [(parent,)] * (3 if parent_idx < 7 else 0)
        for _, label, _, end, *_ in schedule[:18]:
            label_variant = rng.choice([label, label[:2] + label[4:]])
            tables["quarter_reported"].append(
                (
                    parent,
                    label_variant,
                    end + timedelta(30),
                    Decimal(rng.randrange(900, 1200)),
                )
            )
        for product in ("dashboard", "subscription", "Feed / EU", ""):
            for week in range(6):
                status = rng.choice(["active"] * 5 + ["paused", "Active"])
                tables["product_coverage"].append(
                    (parent, product, date(2019, 1, 2) + timedelta(weeks=week), status)
                )
        for merchant, n_days in {
            "all": 600,
            "shop": 150,
            "shop_adjusted": 150,
            "web": 150,
            "kiosk": 20,
        }.items():
            tab, name = f"{parent_idx}_{merchant}", f"Name {parent_idx % 6} {merchant}"
            parent_variant = parent + "_adjusted" * (parent_idx % 3)
            tables["report_options"].append(
                (tab, parent_variant, merchant, parent_idx, name, "captive")
            )
            for sale_date in rng.sample(dates, n_days):
                for market in range(7 if tab == "0_all" else 1):
                    tables["daily_sales"].append(
                        (
                            tab,
                            sale_date,
                            random_amount(),
                            random_amount(),
                            market,
                            random_timestamp(sale_date),
                        )
                    )
                tables["channel_sales"].append(
                    (
                        tab,
                        sale_date,
                        rng.choice(["payment", "store", "Store"]),
                        random_amount(),
                    )
                )
    for change_id in range(300):
        tab, sale_date, _, _, market, _ = rng.choice(tables["daily_sales"][:100])
        op = rng.choice(["upsert", "upsert", "delete", "UPSERT", None])
        key = (
            rng.choice([tab] * 9 + [None]),
            sale_date,
            market + rng.choice([0, 0, 50]),
        )
        change = (
            change_id,
            *key,
            op,
            rng.choice([random_amount(), None]),
            random_amount(),
            random_timestamp(sale_date),
        )
        tables["sales_corrections"] += [change] * rng.choice([1, 1, 2])
    for panel_date in dates[40:290] + dates[400:]:
        for provider, source in ((4101, None), (4102, None), (4101, ""), (7, None)):
            tables["daily_denom"].append(
                (panel_date, provider, source, None, Decimal(rng.randrange(900, 1100)))
            )

    non_null_cols = {
        "loaded_at",
        "market_id",
        "period_begin_date",
        "period_end_date",
        "days",
        "report_days",
    }
    for name in sorted(tables.keys() - {"sales_corrections"}):
        rows = tables[name]
        columns = INPUT_SCHEMAS[name].names
        for row in rng.sample(rows, max(len(rows) // 12, 8)):
            col_idx = rng.randrange(len(columns))
            is_nullable = columns[col_idx] not in non_null_cols and (name, col_idx) != (
                "fiscal_calendar",
                0,
            )
            value = rng.choice(
                [
                    row[col_idx],
                    rng.choice(rows)[col_idx],
                    None if is_nullable else row[col_idx],
                ]
            )
            rows.append((*row[:col_idx], value, *row[col_idx + 1 :]))
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
