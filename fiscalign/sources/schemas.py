"""Schema definitions for all inputs. Each input is validated and cast once, on read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
COUNT = IntegerType()
ID = LongType()
MEASURE = DecimalType(20, 10)
TIMESTAMP = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when an input does not match its expected schema."""


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


SCHEDULE_SCHEMA = _build_schema(
    parent_merchant=TEXT,
    label=TEXT,
    begin_date=DATE,
    end_date=DATE,
    series=TEXT,
    days=COUNT,
    report_start_date=DATE,
    report_end_date=DATE,
    report_days=COUNT,
)

INPUT_SCHEMAS = {
    "daily_sales": _build_schema(
        tab=TEXT,
        date=DATE,
        cs_amount_all=MEASURE,
        index_blended_amount_all=MEASURE,
        market_id=ID,
        loaded_at=TIMESTAMP,
    ),
    "sales_corrections": _build_schema(
        change_id=ID,
        tab=TEXT,
        date=DATE,
        market_id=ID,
        op=TEXT,
        cs_amount_all=MEASURE,
        index_blended_amount_all=MEASURE,
        issued_at=TIMESTAMP,
    ),
    "channel_sales": _build_schema(
        tab=TEXT, date=DATE, channel=TEXT, cs_amount_all=MEASURE
    ),
    # The schedule is maintained manually, so its columns are read as strings and cast during validation.
    "fiscal_schedule": _build_schema(**dict.fromkeys(SCHEDULE_SCHEMA.names, TEXT)),
    "fiscal_calendar": _build_schema(
        parent_merchant=TEXT,
        schedule=TEXT,
        label=TEXT,
        period_begin_date=DATE,
        period_end_date=DATE,
        series=TEXT,
        days=COUNT,
        report_start_date=DATE,
        report_end_date=DATE,
        report_days=COUNT,
    ),
    "report_options": _build_schema(
        tab=TEXT,
        parent_merchant=TEXT,
        merchant=TEXT,
        order_id=ID,
        format_name=TEXT,
        format=TEXT,
    ),
    "coverage": _build_schema(parent_merchant=TEXT),
    "quarter_reported": _build_schema(
        parent_merchant=TEXT,
        quarter=TEXT,
        reported_on=DATE,
        reported_revenue=DecimalType(18, 2),
    ),
    "product_coverage": _build_schema(
        parent_merchant=TEXT, product=TEXT, snapshot_date=DATE, status=TEXT
    ),
    "daily_denom": _build_schema(
        optimized_date=DATE,
        cobrand_id=ID,
        source=TEXT,
        blended_denom_filter=TEXT,
        transactions=MEASURE,
    ),
}

# Flags schedule rows that have more fields than the file's header.
SURPLUS_FLAG_COLUMN = "has_surplus_fields"

# Columns the sales reports do not require. They are filled with nulls when missing from a source.
OPTIONAL_COLUMNS = {
    "daily_sales": ("market_id", "loaded_at"),
    "fiscal_calendar": ("schedule",),
    "quarter_reported": ("reported_on", "reported_revenue"),
}


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match the schema of input ``name``. Raise if a required column is missing."""
    expected_schema = INPUT_SCHEMAS[name]
    if df.schema == expected_schema:
        return df
    missing_columns = [
        column for column in expected_schema.names if column not in df.columns
    ]
    if missing_required := [
        column
        for column in missing_columns
        if column not in OPTIONAL_COLUMNS.get(name, ())
    ]:
        raise SchemaError(f"{name} lacks the column(s) {', '.join(missing_required)}")
    filled_df = df.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
    flag_columns = [column for column in df.columns if column == SURPLUS_FLAG_COLUMN]
    return filled_df.select(
        *(F.col(field.name).cast(field.dataType) for field in expected_schema),
        *flag_columns,
    )


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Validate that column names and types exactly match input ``name``, and return ``df`` in schema column order."""
    expected = {
        field.name: field.dataType.simpleString() for field in INPUT_SCHEMAS[name]
    }
    actual = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual.get(column, 'missing')}, expected {expected.get(column, 'no such column')}"
        for column in expected | actual
        if actual.get(column) != expected.get(column)
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return df.select(*expected)
