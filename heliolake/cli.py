"""Command-line interface: one subcommand per job, with an option for each job parameter."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import datetime

from heliolake.jobs import JOBS
from heliolake.models.output_model import Settings
from heliolake.models.terms import TERM_SETS
from heliolake.operators.guards import RejectedInput
from heliolake.session import build_session
from heliolake.sources.services import WebService
from heliolake.sources.transport import Caller, HttpTransport

_ARG_TYPE_PARSERS = {datetime: datetime.fromisoformat, int: int, float: float}
_OPTION_HELP = {
    "root": "the lake to write to; by default a new one under spark.checkpoint.dir",
    "every": "keep running at this interval, such as '5 minutes'; by default catch up and end",
    "strict": "fail on the first offender",
    "merge": "upsert into the touched months instead of replacing them",
    "raw_folder": "an existing archive of raw answers",
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="heliolake", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.add_argument(
            "data_dir", help="a folder of <table>.parquet, or the root of a lake"
        )
        subparser.add_argument(
            "--output", help="save the result as Parquet in this new folder"
        )
        _add_options(subparser, job)
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run one job, and save its result or show the first rows."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output = options.pop("output")
    if "live" in options:
        client = Caller(HttpTransport(options.pop("timeout")), options.pop("attempts"))
        service = WebService(client, options.pop("connections"))
        if options.pop("live"):
            options["service"] = service
    if "terms" in options:
        options["settings"] = Settings(
            *[options.pop(field.name) for field in fields(Settings)]
        )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("heliolake").setLevel(logging.INFO)
    try:
        result = job(build_session(), **options)
    except (RejectedInput, FileNotFoundError) as exc:
        raise SystemExit(f"{job.__name__}: {exc}") from exc
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if name == "service":
            _add_service_options(parser)
        elif name == "settings":
            _add_model_options(parser)
        elif type_hints[name] is bool:
            parser.add_argument(flag, action="store_true", help=_OPTION_HELP[name])
        elif default is parameter.empty:
            parser.add_argument(
                flag, type=_ARG_TYPE_PARSERS.get(type_hints[name], str), required=True
            )
        else:
            help_text = _OPTION_HELP.get(name, "default: %(default)s")
            arg_type = _ARG_TYPE_PARSERS.get(type_hints[name], str)
            parser.add_argument(flag, type=arg_type, default=default, help=help_text)


def _add_model_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("the model's settings, as ranked by model_tuning")
    group.add_argument("--terms", choices=TERM_SETS, default=Settings.terms)
    group.add_argument("--penalty", type=float, default=Settings.penalty)
    group.add_argument("--region-penalty", type=float, default=Settings.region_penalty)


def _add_service_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("calling the services")
    group.add_argument(
        "--live", action="store_true", help="call them instead of replaying"
    )
    group.add_argument(
        "--connections", type=int, default=WebService.connections, help="at once"
    )
    group.add_argument(
        "--timeout", type=float, default=HttpTransport.timeout_s, help="seconds"
    )
    group.add_argument(
        "--attempts", type=int, default=Caller.max_attempts, help="per request"
    )
