"""Command-line interface with one subcommand per job and a flag for each keyword-only job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from leadmill.catalog import JOBS
from leadmill.runtime import build_session
from leadmill.settings import DEFAULTS, Settings, apply_overrides

# Keyword arguments for ``add_argument``, keyed by the type annotation of the job parameter.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
    "date | None": {"type": date.fromisoformat},
    "datetime | None": {"type": datetime.fromisoformat},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leadmill", description="Run one lead desk job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", dest="input_dir", required=True, help="folder of input tables"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows of the result to print"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "output_dir":
                subparser.add_argument(
                    "--output", dest="output_dir", required=True, help="results folder"
                )
            elif parameter.name == "settings":
                subparser.add_argument(
                    "--settings", type=Path, help="JSON file of changes to the defaults"
                )
                subparser.add_argument(
                    "--as-of",
                    type=date.fromisoformat,
                    help="day to measure recency from",
                )
            elif parameter.kind is parameter.KEYWORD_ONLY:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag,
                    default=parameter.default,
                    **_ARGPARSE_KWARGS_BY_TYPE[parameter.annotation],
                )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="new folder for the result as Parquet"
        )
    return parser


def _resolve_settings(path: Path | None, as_of: date | None) -> Settings:
    settings = apply_overrides(
        DEFAULTS, json.loads(path.read_text(encoding="utf-8")) if path else {}
    )
    return replace(settings, as_of=as_of or settings.as_of)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job, log its output directories and print the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    rows_to_show = options.pop("show")
    save_path = options.pop("save")
    if "settings" in options:
        options["settings"] = _resolve_settings(
            options["settings"], options.pop("as_of")
        )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("leadmill").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, **options)
    if save_path:
        result_df.write.parquet(save_path)
        result_df = spark.read.parquet(save_path)
    if rows_to_show:
        result_df.show(rows_to_show)
