"""The end-to-end weekly refresh, run on Fridays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fiscalign.operators.periods import to_calendar_schema
from fiscalign.plans.calendars import calendar_roll
from fiscalign.plans.progress import ProgressTracker
from fiscalign.plans.report_builder import ReportBuilder
from fiscalign.plans.reports import publish_reports, read_stored_reports
from fiscalign.settings import Settings
from fiscalign.sources.delimited import get_calendar_file_path, read_calendar_file
from fiscalign.sources.outputs import OutputFolder
from fiscalign.sources.warehouse import Source, Warehouse


def weekly_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings | None = None,
) -> DataFrame:
    """Roll the schedule, load the exported file into the calendar table and rebuild the twelve reports from it.

    When restarted with the same output folder and run date, an interrupted run resumes at its first incomplete stage.
    A completed run is rerun from the start.
    """
    settings = Settings.of(settings)
    warehouse = Warehouse.of(spark, source)
    folder = OutputFolder(spark, output)
    calendar_path = get_calendar_file_path(folder.path, settings.run_date)
    calendar_table = folder.table("calendar")
    stages = {
        "roll": lambda: calendar_roll(spark, warehouse, str(folder), settings),
        "load": lambda: calendar_table.replace(
            to_calendar_schema(read_calendar_file(spark, calendar_path))
        ),
        "report": lambda: publish_reports(
            ReportBuilder(warehouse, settings, calendar_table.read()), folder
        ),
    }
    ProgressTracker(
        folder.path / "_progress" / f"weekly_refresh_{settings.run_date:%Y%m%d}"
    ).run(stages, resume=True)
    return read_stored_reports(folder)
