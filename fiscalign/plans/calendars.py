"""Jobs for the fiscal schedule and the calendar table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalign.functions.dates import get_cutoff_date, first_friday, weekly_dates
from fiscalign.functions.labels import shift_label
from fiscalign.functions.names import PERIOD_KEY
from fiscalign.operators import periods, roll, schedule
from fiscalign.plans.parallel import in_parallel
from fiscalign.settings import Settings
from fiscalign.sources import delimited
from fiscalign.sources.files import SharedPath
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.schemas import SCHEDULE_SCHEMA
from fiscalign.sources.scratch import materialize
from fiscalign.sources.warehouse import DELIMITED_SUFFIXES, Source, Warehouse


def schedule_load(spark: SparkSession, source: Source) -> DataFrame:
    """Load the typed schedule, with one valid row per company and quarter."""
    return schedule.get_valid_schedule(_load_schedule_fields(spark, source))


def schedule_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine invalid schedule rows with their rejection reasons, for analysts to fix."""
    return _quarantine_schedule_rows(
        _load_schedule_fields(spark, source), OutputFolder(spark, output)
    )


def calendar_roll(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Truncate each schedule at the data cutoff, add the prelim pairs and write the calendar file for the run date.

    Invalid schedule rows are quarantined. Rerunning a date overwrites that date's file. Returns the contents of
    the file.
    """
    settings = Settings.of(settings)
    folder = OutputFolder(spark, output)
    raw_schedule = _load_schedule_fields(spark, source)
    target, _ = in_parallel(
        spark,
        lambda: _deliver_calendar(
            schedule.get_valid_schedule(raw_schedule), folder, settings
        ),
        lambda: _quarantine_schedule_rows(raw_schedule, folder),
    )
    return delimited.read_calendar_file(spark, target)


def calendar_file_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Export the calendar file and return its numbered records, exactly as a downstream loader will read them."""
    settings = Settings.of(settings)
    target = _deliver_calendar(
        schedule_load(spark, source), OutputFolder(spark, output), settings
    )
    return delimited.read_numbered_records(spark, target)


def calendar_roll_failures(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """List the companies whose schedule would fail a strict roll, and what each schedule is missing."""
    settings = Settings.of(settings)
    return roll.find_roll_failures(
        schedule_load(spark, source), settings.cutoff, settings.keep
    )


def prelim_overlap_resolution(
    spark: SparkSession, source: Source, settings: Settings | None = None
) -> DataFrame:
    """Return the prelim pair that each ``keep`` policy produces when multiple periods are open at the cutoff."""
    settings = Settings.of(settings)
    return roll.compare_overlap_policies(schedule_load(spark, source), settings.cutoff)


def prelim_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
    first_run_date: date | None = None,
    last_run_date: date | None = None,
) -> DataFrame:
    """Backfill the prelim pairs of past weekly runs for backtests, by default for every Friday of the previous year.

    The table is partitioned by run date. Only the requested partitions are overwritten and returned.
    """
    settings = Settings.of(settings)
    year = settings.run_date.year - 1
    run_dates = weekly_dates(
        first_run_date or first_friday(date(year, 1, 1)),
        last_run_date or date(year, 12, 31),
    )
    first_cutoff = get_cutoff_date(run_dates[0])
    last_cutoff = get_cutoff_date(run_dates[-1])
    prelims = roll.build_prelim_periods(
        schedule_load(spark, source), first_cutoff, last_cutoff, settings.keep
    )
    run_date = F.date_add("cutoff", (run_dates[0] - first_cutoff).days)
    table = OutputFolder(spark, output).table(
        "prelim_backfill", partition_by="run_date"
    )
    partitions = [(day,) for day in run_dates]
    table.replace_partitions(
        prelims.select(run_date.alias("run_date"), *SCHEDULE_SCHEMA.names), partitions
    )
    return table.read(partitions)


def calendar_periods(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the valid calendar periods used by all sales jobs, and quarantine the remaining rows."""
    calendar = Warehouse.of(spark, source)["fiscal_calendar"]
    quarantine_calendar_rows(calendar, OutputFolder(spark, output))
    return periods.get_valid_periods(calendar)


def calendar_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Quarantine the calendar rows excluded from sales jobs, with their rejection reasons."""
    return quarantine_calendar_rows(
        Warehouse.of(spark, source)["fiscal_calendar"], OutputFolder(spark, output)
    )


def period_year_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Report how each period in the calendar table aligns with the same period in the prior year."""
    return periods.with_year_alignment(
        periods.get_valid_periods(Warehouse.of(spark, source)["fiscal_calendar"])
    ).select(
        *PERIOD_KEY,
        shift_label("label", -1).alias("previous_label"),
        "extra_days",
        "start_shift_days",
        "kind",
        F.weekday("report_start_date").alias("start_weekday"),
    )


def calendar_table_merge(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Merge this week's roll into the stored calendar and return the inserted, updated, deleted and retained rows.

    The stored calendar is initialized from the warehouse calendar, which is never modified.
    """
    settings = Settings.of(settings)
    folder = OutputFolder(spark, output)
    table = folder.table("calendar")
    if not table.exists():
        initial_periods = periods.get_valid_periods(
            Warehouse.of(spark, source)["fiscal_calendar"]
        )
        table.replace(
            initial_periods.select(*PERIOD_KEY, *periods.PERIOD_VALUE_COLUMNS)
        )
    rolled = roll.roll_calendar(
        schedule_load(spark, source), settings.cutoff, settings.keep
    )
    changes = folder.publish(
        "calendar_changes",
        periods.diff_calendars(table.read(), periods.to_calendar_schema(rolled)),
    )
    table.replace(changes.where("action != 'delete'").drop("action"))
    return changes


def quarantine_calendar_rows(calendar: DataFrame, folder: OutputFolder) -> DataFrame:
    """Write malformed and conflicting calendar rows to quarantine and return them."""
    return folder.publish(
        "quarantine/fiscal_calendar", periods.get_rejected_calendar_rows(calendar)
    )


def _load_schedule_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Load the raw schedule. Delimited files are materialized so that they are parsed only once."""
    warehouse = Warehouse.of(spark, source)
    raw_schedule = warehouse.as_written("fiscal_schedule")
    return (
        materialize(raw_schedule)
        if warehouse.location("fiscal_schedule").endswith(DELIMITED_SUFFIXES)
        else raw_schedule
    )


def _quarantine_schedule_rows(
    raw_schedule: DataFrame, folder: OutputFolder
) -> DataFrame:
    return folder.publish(
        "quarantine/fiscal_schedule", schedule.get_rejected_schedule_rows(raw_schedule)
    )


def _deliver_calendar(
    valid_schedule: DataFrame, folder: OutputFolder, settings: Settings
) -> SharedPath:
    if settings.strict:
        roll.require_prelim_pairs(valid_schedule, settings.cutoff, settings.keep)
    target = delimited.get_calendar_file_path(folder.path, settings.run_date)
    delimited.write_calendar_file(
        roll.roll_calendar(valid_schedule, settings.cutoff, settings.keep), target
    )
    return target
