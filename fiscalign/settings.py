"""Business parameters for a run. Jobs read the date from here, never the system clock, so runs are reproducible."""

from __future__ import annotations

import os
import tomllib
from dataclasses import dataclass, field
from datetime import date
from pathlib import Path

from fiscalign.functions.dates import get_cutoff_date

SETTINGS_ENV_VAR = "FISCALIGN_SETTINGS"


@dataclass(frozen=True)
class Settings:
    """The parameters a run depends on in addition to its input tables.

    Attributes:
        run_date: The date of the run, which determines the data cutoff and the calendar file name. Defaults to today.
        panel_ids: The data providers (``cobrand_id``) whose transactions make up the panel. Required for index jobs.
        long_quarter_days: Length of a quarter with an extra week; the quarter a year later laps it.
        suppressed_labels: Periods excluded from the calendar-shift reports for every company that is lapping.
        suppressed_periods: ``(company, label)`` pairs excluded from the calendar-shift reports.
        keep: Which of several open periods becomes the prelim period: ``"earliest"`` or ``"latest"``.
        strict: Fail a calendar roll if either of a company's two prelim periods cannot be generated.
    """

    run_date: date = field(default_factory=date.today)
    panel_ids: tuple[int, ...] = ()
    long_quarter_days: int = 98
    suppressed_labels: tuple[str, ...] = ()
    suppressed_periods: tuple[tuple[str, str], ...] = ()
    keep: str = "earliest"
    strict: bool = False

    @classmethod
    def of(cls, settings: Settings | None) -> Settings:
        """Return ``settings``, or load the deployment's settings if it is None."""
        return settings or cls.read()

    @classmethod
    def read(
        cls, path: str | os.PathLike | None = None, run_date: date | None = None
    ) -> Settings:
        """Load settings from the TOML file at ``path``, falling back to ``FISCALIGN_SETTINGS`` if it is set.

        No periods are suppressed by default, and the run date is today unless it is passed here or set in the file.
        """
        path = path or os.environ.get(SETTINGS_ENV_VAR)
        config = tomllib.loads(Path(path).read_text(encoding="utf-8")) if path else {}
        config |= {"run_date": run_date} if run_date else {}
        return cls(**{name: _lists_to_tuples(value) for name, value in config.items()})

    @property
    def cutoff(self) -> date:
        """The last day with data."""
        return get_cutoff_date(self.run_date)


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value
