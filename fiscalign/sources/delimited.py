"""Read and write pipe-delimited files with headers: the analyst-maintained schedule and the exports sent to analysts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalign.functions.dates import FILE_DATE_FORMAT
from fiscalign.functions.names import PARENT_COL
from fiscalign.sources.files import SharedPath
from fiscalign.sources.schemas import SURPLUS_FLAG_COLUMN, SCHEDULE_SCHEMA

# Quote only fields that contain a pipe, quote or line break. Escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "dateFormat": FILE_DATE_FORMAT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Override the comment character; otherwise the writer quotes names that start with "#".
CSV_WRITE_OPTIONS = CSV_OPTIONS | {"comment": "\0", "lineSep": "\n"}
RECORD_PATTERN = r'(?:[^"\n]++|"[^"]*+")++'
UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?>"(?:[^"]++|"")*+"[^|]*+|(?!")[^|]*+)\|)*+"(?:[^"]++|"")*+\z'
)
CORRUPT_RECORD_COLUMN = "_misfit"
RECORDS_PER_PART = 250_000


def read_delimited(
    spark: SparkSession, path: object, flag_surplus: bool = False
) -> DataFrame:
    """Read a file, or a directory of files with the same header, as string columns. Empty fields become null.

    A record with more fields than the header fails the read, unless ``flag_surplus`` is set, which marks it in an
    additional column. An unclosed quote that consumes subsequent records always fails the read. Files are split across
    tasks unless a quoted field spans multiple lines.
    """
    is_multiline = (
        not spark.read.text(str(path))
        .where(F.col("value").rlike(UNCLOSED_QUOTE_PATTERN))
        .isEmpty()
    )
    reader = spark.read.options(
        **CSV_OPTIONS,
        multiLine=is_multiline,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
    )
    header_schema = reader.csv(str(path)).schema
    raw_df = reader.schema(
        StructType([*header_schema]).add(CORRUPT_RECORD_COLUMN, "string")
    ).csv(str(path))
    fields = [F.col(f"`{name}`") for name in header_schema.names]
    corrupt_record = F.col(CORRUPT_RECORD_COLUMN)

    def count_delimiters(text: Column) -> Column:
        return F.regexp_count(text, F.lit(r"\|"))

    def has_unclosed_quote(field: Column) -> Column:
        return field.rlike(r"[\r\n]") & (
            corrupt_record.isNotNull() | (count_delimiters(field) >= len(fields) - 1)
        )

    has_surplus = (
        count_delimiters(F.regexp_replace(corrupt_record, '"[^"]*"', "")) >= len(fields)
    ).eqNullSafe(True)
    error = F.when(
        F.exists(F.array(*fields), has_unclosed_quote), "a quote is never closed"
    )
    error = (
        error
        if flag_surplus
        else error.when(has_surplus, "there are more fields than in the header")
    )
    message = F.concat(
        F.lit(f"{path}: "),
        error,
        F.lit(" in "),
        F.substring(F.concat_ws("|", *fields), 1, 200),
    )
    valid_df = raw_df.where(F.when(error.isNotNull(), F.raise_error(message)).isNull())
    return (
        valid_df.select(*fields, has_surplus.alias(SURPLUS_FLAG_COLUMN))
        if flag_surplus
        else valid_df.select(*fields)
    )


def write_delimited(rows: DataFrame, target: SharedPath) -> None:
    """Write ``rows`` to the directory ``target`` as part files in row order, each with its own header.

    Output is staged, so the directory appears only once it is complete. Any existing output at ``target`` is moved
    to a sibling ``_replaced-*`` backup.
    """
    staging_dir = target.sibling(f"draft-{uuid4().hex}")
    rows.write.options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_PART).csv(
        str(staging_dir)
    )
    staging_dir.supersede(target)


def write_file_per_folder(
    rows: DataFrame,
    order: Sequence[Column | str],
    files: Mapping[str, SharedPath],
    work: SharedPath,
) -> None:
    """Write one file per value of the ``folder`` column, sorted by ``order``, to the path given in ``files``.

    A single task sorts and writes each file, spilling to disk as needed. Values with no rows get a header-only file.
    """
    sorted_df = rows.repartition("folder").sortWithinPartitions("folder", *order)
    # Cast decimals to strings so that small values are not written in scientific notation.
    decimal_casts = {
        name: F.col(name).try_cast("string")
        for name, dtype in rows.dtypes
        if dtype.startswith("decimal")
    }
    sorted_df.withColumns(decimal_casts).write.options(
        **CSV_WRITE_OPTIONS, maxRecordsPerFile=0
    ).partitionBy("folder").csv(str(work))
    for folder, target in files.items():
        part_files = [
            name
            for name in (work / f"folder={folder}").children()
            if name.startswith("part-")
        ]
        for name in part_files:
            (work / f"folder={folder}" / name).rename(target)
        if not part_files:
            target.create_text(
                CSV_OPTIONS["sep"].join(rows.drop("folder").columns) + "\n"
            )


def read_typed(
    spark: SparkSession, files: Sequence[SharedPath], schema: StructType
) -> DataFrame:
    """Read exported files with ``schema``. Unquoted empty fields become null and quoted ones become empty strings."""
    # Spark reads both as null unless nullValue is set to a sentinel that never occurs in the data.
    reader = spark.read.schema(schema).options(
        **CSV_WRITE_OPTIONS, nullValue=uuid4().hex, multiLine=True
    )
    return reader.options(enforceSchema=False, mode="FAILFAST").csv(
        [str(path) for path in files]
    )


def read_numbered_records(spark: SparkSession, path: object) -> DataFrame:
    """Read an export directory as ``line_no`` and ``line``, treating its part files as one file with a single header."""
    parts_df = spark.read.text(str(path), wholetext=True).select(
        F.col("_metadata.file_name").alias("part"),
        F.regexp_extract_all("value", F.lit(RECORD_PATTERN), 0).alias("records"),
    )
    # Number records using per-file offsets to avoid sorting them all in a single task.
    part_names, record_counts = zip(
        *sorted(parts_df.select("part", F.size("records") - 1).collect()), strict=True
    )
    offsets = pa.table(
        {"part": part_names, "start": list(accumulate(record_counts[:-1], initial=1))}
    )
    return (
        parts_df.join(spark.createDataFrame(offsets), "part")
        .select("part", "start", F.posexplode("records").alias("position", "line"))
        .where((F.col("position") > 0) | (F.col("part") == part_names[0]))
        .select((F.col("start") + F.col("position")).alias("line_no"), "line")
    )


def get_calendar_file_path(folder: SharedPath, run_date: date) -> SharedPath:
    """Return the output path of the rolled calendar for ``run_date``."""
    return folder / f"fiscal_calendar_{run_date:%Y%m%d}.csv"


def write_calendar_file(calendar_df: DataFrame, target: SharedPath) -> None:
    """Write a rolled calendar sorted by company and quarter, with each prelim before the quarter it is derived from."""
    sorted_df = calendar_df.select(*SCHEDULE_SCHEMA.names).orderBy(
        PARENT_COL, "report_end_date", "end_date", F.desc("label")
    )
    write_delimited(sorted_df, target)


def read_calendar_file(spark: SparkSession, path: object) -> DataFrame:
    """Read an exported calendar with ``SCHEDULE_SCHEMA``, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(SCHEDULE_SCHEMA).options(
        **CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(str(path))
