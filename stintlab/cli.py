"""Command-line interface: `python -m stintlab JOB DATA_DIR [options]`."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from stintlab import plans
from stintlab.session import session_builder

Job = Callable[..., DataFrame]


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions with signature `(spark, data_dir, ...)`, keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def find_jobs() -> dict[str, Job]:
    """Discover the jobs in all modules of `stintlab.plans`."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        jobs |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per additional job parameter."""
    parser = argparse.ArgumentParser(prog="stintlab", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--result", help="a new folder for the result, which is else shown"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            default = parameter.default
            if isinstance(default, bool):
                command.add_argument(flag, action="store_true")
            elif isinstance(default, tuple):
                command.add_argument(
                    flag, type=type(default[0]), nargs="+", default=default
                )
            elif parameter.kind != parameter.VAR_KEYWORD:
                arg_type = str if default is None else type(default)
                command.add_argument(flag, type=arg_type, default=default)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job named in the arguments. `jobs` defaults to the racing jobs."""
    args = vars(build_parser(jobs or find_jobs()).parse_args(argv))
    job = args.pop("job")
    output_dir = args.pop("result")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stintlab").setLevel(logging.INFO)

    result_df = job(session_builder(f"stintlab {job.__name__}").getOrCreate(), **args)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(truncate=False)
