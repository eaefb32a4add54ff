"""Command-line interface. Options are derived from job signatures and the Settings fields."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from riskscope.errors import RiskscopeError, SettingsError
from riskscope.session import start_session
from riskscope.settings import DEFAULTS, Settings

type Job = Callable[..., DataFrame]

_PATH_OPTIONS = {
    "data_dir": "folder that holds the input tables",
    "output_dir": "folder to write to; use the same one again to replace or resume",
    "model_dir": "a model that an earlier job saved, in place of a new fit or the tree tables",
    "study_dir": "the output folder of a study that saved its model, in place of the logs",
    "lock_path": "a lock that an earlier job wrote, in place of the model_locks table",
    "exports": "CSV files to load, in place of the snapshot_lines table",
}
_REQUIRED_PATHS = ("data_dir", "output_dir")


def run(job: Job, argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run a single job."""
    parser = argparse.ArgumentParser(prog=job.__name__, description=inspect.getdoc(job))
    _add_options(parser, job)
    _execute(job, parser.parse_args(argv))


def dispatch_job(jobs: Mapping[str, Job], argv: Sequence[str] | None = None) -> None:
    """Run the job named by the first command-line argument."""
    parser = argparse.ArgumentParser(prog="riskscope")
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=docstring), job
        )
    options = parser.parse_args(argv)
    _execute(jobs[options.job], options)


def parse_settings(values: Mapping[str, object]) -> Settings:
    """Parse string or JSON values into Settings, using defaults for omitted fields."""

    def convert(value, default):
        if isinstance(default, date):
            return date.fromisoformat(value)
        return (
            tuple(map(float, value))
            if isinstance(default, tuple)
            else type(default)(str(value))
        )

    if unknown_names := set(values) - {field.name for field in fields(Settings)}:
        raise SettingsError(f"unknown settings: {', '.join(sorted(unknown_names))}")
    converted = {}
    for name, value in values.items():
        try:
            converted[name] = convert(value, getattr(DEFAULTS, name))
        except (TypeError, ValueError) as exc:
            raise SettingsError(f"{name} cannot be {value!r}") from exc
    return Settings(**converted)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    job_params = inspect.signature(job).parameters
    for name, help_text in _PATH_OPTIONS.items():
        if name in job_params:
            parser.add_argument(
                _to_cli_flag(name), required=name in _REQUIRED_PATHS, help=help_text
            )
    if "enforce" in job_params:
        parser.add_argument(
            "--enforce", action="store_true", help="stop if a rule is broken"
        )
    parser.add_argument(
        "--save-result", help="new folder to write the result to, as Parquet"
    )
    parser.add_argument(
        "--show", type=int, default=30, help="rows of the result to print"
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set one"
    )
    if "settings" not in job_params:
        return
    group = parser.add_argument_group("run settings")
    group.add_argument(
        "--settings", type=Path, help="JSON file of settings; options override it"
    )
    for field in fields(Settings):
        nargs = "+" if isinstance(field.default, tuple) else None
        help_text = f"default {field.default}"
        group.add_argument(
            _to_cli_flag(field.name), nargs=nargs, metavar="X", help=help_text
        )


def _execute(job: Job, options: argparse.Namespace) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("riskscope").setLevel(logging.INFO)
    provided = {
        name: value for name, value in vars(options).items() if value is not None
    }
    job_kwargs = {
        name: provided[name] for name in (*_PATH_OPTIONS, "enforce") if name in provided
    }
    try:
        if "settings" in vars(options):
            file_settings = (
                json.loads(options.settings.read_text("utf-8"))
                if options.settings
                else {}
            )
            setting_names = {field.name for field in fields(Settings)}
            cli_overrides = {
                name: value for name, value in provided.items() if name in setting_names
            }
            job_kwargs["settings"] = parse_settings(file_settings | cli_overrides)
        result_df = job(
            start_session(f"riskscope {job.__name__}", options.master), **job_kwargs
        )
    except RiskscopeError as exc:
        raise SystemExit(f"{job.__name__} stopped: {exc}") from exc
    if options.save_result:
        result_df.write.parquet(options.save_result)
        result_df = result_df.sparkSession.read.parquet(options.save_result)
    result_df.show(options.show, truncate=False)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
