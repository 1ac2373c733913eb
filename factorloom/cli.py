"""Command-line interface: ``python -m factorloom <job> <data_dir> [options]``.

Each job's options are generated from the keyword arguments of its function.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from factorloom.jobs import JOBS
from factorloom.plans.models.dataset import SplitPeriods
from factorloom.session import build_session
from factorloom.sources.database import MarketDatabase


def periods(text: str) -> SplitPeriods:
    return SplitPeriods(*map(date.fromisoformat, text.split(",")))


def database(path: str) -> MarketDatabase:
    """Load connection settings from a JSON file to keep credentials out of the process list."""
    return MarketDatabase(**json.loads(Path(path).read_text(encoding="utf-8")))


_SPECIAL_OPTIONS = {
    "output_dir": {
        "help": "folder to publish to; reuse it to resume (default: a new one)"
    },
    "history_csv": {
        "metavar": "FILE",
        "help": "an existing history to take over on first use",
    },
    "periods": {
        "type": periods,
        "metavar": "TRAIN_END,VALID_END",
        "help": "two ISO dates",
    },
    "database": {
        "type": database,
        "metavar": "FILE",
        "help": "JSON with url, table and more",
    },
    "run_times": {
        "type": datetime.fromisoformat,
        "nargs": "+",
        "help": "ISO times, in order",
    },
    "first_load_time": {"type": datetime.fromisoformat, "help": "an ISO time"},
    "factors": {
        "nargs": "+",
        "help": "factor names, or @FILE with one per line (default: all)",
    },
    "factor_file": {
        "metavar": "FILE",
        "help": "factor names (default: those that pruning keeps)",
    },
    "allow_untrained": {
        "action": "store_true",
        "default": False,
        "help": "publish it anyway",
    },
}


def _get_argument_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.name in _SPECIAL_OPTIONS:
        return _SPECIAL_OPTIONS[parameter.name]
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple):
        return {"type": type(default[0]), "nargs": "+", "help": "default: %(default)s"}
    return {"type": type(default), "help": "default: %(default)s"}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job).replace("%", " percent")
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.add_argument(
        "data_dir", help="folder with the input tables as <name>.parquet"
    )
    parser.add_argument("--save-to", help="write the result to this new Parquet folder")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        parser.add_argument(
            flag, **{"default": parameter.default, **_get_argument_kwargs(parameter)}
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="factorloom",
        description="Run one job on Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        _add_job_subcommand(subparsers, name, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    save_to = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("factorloom").setLevel(logging.INFO)
    result_df = JOBS[job_name](build_session(f"factorloom {job_name}"), **options)
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(truncate=False)
