"""Checkpoint a job's completed steps so that an interrupted run can resume."""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Callable, Mapping
from typing import NamedTuple

from fiscalign.sources.files import SharedPath

log = logging.getLogger(__name__)


class FinishedStep(NamedTuple):
    position: int
    name: str
    seconds: float


class ProgressTracker:
    """Tracks progress in one directory per run under ``path``, with a checkpoint file for each completed step."""

    def __init__(self, path: SharedPath):
        self._path = path

    def open(self, resume: bool) -> SharedPath:
        """Return a new run directory, or the latest one if ``resume`` is set and that run was never closed."""
        run_ids = self._path.children()
        if resume and run_ids and not (self._path / run_ids[-1] / "complete").exists():
            return self._path / run_ids[-1]
        run_dir = self._path / f"{int(run_ids[-1]) + 1 if run_ids else 1:06d}"
        (run_dir / "started").create_text("")
        return run_dir

    def close(self, run_dir: SharedPath) -> None:
        """Mark a run as complete so that it cannot be resumed."""
        (run_dir / "complete").create_text("")

    def run(
        self, steps: Mapping[str, Callable[[], object]], resume: bool
    ) -> list[FinishedStep]:
        """Run ``steps`` in order until one raises. With ``resume``, skip those completed by an interrupted run."""
        run_dir = self.open(resume)
        checkpoint_paths = (
            run_dir / name for name in run_dir.children() if name.endswith(".json")
        )
        finished_steps = [
            FinishedStep(**json.loads(path.read_text())) for path in checkpoint_paths
        ]
        finished_names = {step.name for step in finished_steps}
        for position, (name, action) in enumerate(steps.items(), start=1):
            if name in finished_names:
                log.info("%d. %s was already done", position, name)
                continue
            start_time = time.monotonic()
            action()
            finished_steps.append(
                FinishedStep(position, name, time.monotonic() - start_time)
            )
            (run_dir / f"{len(finished_steps):06d}.json").create_text(
                json.dumps(finished_steps[-1]._asdict())
            )
            log.info("%d. %s took %.3f seconds", *finished_steps[-1])
        self.close(run_dir)
        return finished_steps
