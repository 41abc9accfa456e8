"""Command-line entry point: ``python -m wardlens JOB --data FOLDER``."""

from __future__ import annotations

import argparse
import json
import pkgutil
from collections.abc import Sequence

from wardlens.catalog import discover_jobs
from wardlens.command_line import OUTPUT_OPTION, Option, build_job_parser, run_job
from wardlens.plans.settings import DEFAULT_SETTINGS, StudySettings, build_grid_searches

TRAINING_ROWS_HELP = "most rows that a forest or booster learns from, or 'all'"


def row_bound(text: str) -> int | None:
    """Parse a row limit, returning ``None`` (no limit) for ``all``."""
    return None if text == "all" else int(text)


def bounded_settings(text: str) -> StudySettings:
    """Return the default settings with the training row limit parsed by :func:`row_bound`."""
    return DEFAULT_SETTINGS.with_training_rows(row_bound(text))


def grids(text: str) -> dict:
    """Build grid searches from a JSON object mapping classifiers to hyperparameter grids."""
    return build_grid_searches(json.loads(text))


OPTIONS = {
    "output_dir": OUTPUT_OPTION,
    "files_dir": Option("--files", str, "folder of comma-separated sheet files"),
    "max_levels": Option("--max-levels", int, "most category levels to encode"),
    "max_lists": Option("--max-lists", int, "most column lists to handle"),
    "seed": Option("--seed", int, "seed of the random choices"),
    "folds": Option("--folds", int, "number of folds"),
    "n_rows": Option("--rows", int, "number of rows"),
    "training_rows": Option("--training-rows", row_bound, TRAINING_ROWS_HELP),
    "settings": Option("--training-rows", bounded_settings, TRAINING_ROWS_HELP),
    "searches": Option(
        "--grids", grids, 'what to tune, as in {"svm": {"cost": [0.1, 1]}}'
    ),
    "function": Option(
        "--function", pkgutil.resolve_name, "the function to run, as module:name"
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all batch and streaming jobs on the observation sheet."""
    return build_job_parser("wardlens", discover_jobs(), OPTIONS)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_job(build_parser().parse_args(argv))


if __name__ == "__main__":
    main()
