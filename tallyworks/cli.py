"""Command-line interface: ``python -m tallyworks <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallyworks.commands import COMMANDS, REPORTS
from tallyworks.session import build_session
from tallyworks.sources.formats import FORMATS, AvroUnavailableError
from tallyworks.sources.partitioned import UnsafeStoreError
from tallyworks.sources.scripts import ScriptError

_MAX_DISPLAY_ROWS = 40
_USER_ERRORS = (
    AvroUnavailableError,
    FileExistsError,
    FileNotFoundError,
    ScriptError,
    UnsafeStoreError,
)
_ARGUMENT_OPTIONS = {
    "name": {"choices": REPORTS, "metavar": "name", "help": "one of the reports below"},
    "database": {
        "help": "where to register the tables; by default one named after the output"
    },
    "folder_key": {
        "help": "count the files below a folder <key>=<name> as one file of that name"
    },
    "keep_returns": {"help": "take a CR before a line's LF for text"},
    "file_format": {"choices": FORMATS},
    "every": {
        "help": "keep running at an interval such as '1 minute'; else end when caught up"
    },
}


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _ARGUMENT_OPTIONS.get(parameter.name, {})
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **options)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    else:
        parser.add_argument(
            flag, type=parameter.annotation, default=parameter.default, **options
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyworks")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__.replace("%", "%%"),
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _session, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    report_help = (
        f"  {name}\n      {report.__doc__}" for name, report in REPORTS.items()
    )
    subparsers.choices["report"].epilog = "\n".join(["reports:", *report_help])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show the first rows of the DataFrame it returns, if any."""
    args = vars(_build_parser().parse_args(argv))
    name = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyworks").setLevel(logging.INFO)
    try:
        result_df = COMMANDS[name](build_session(f"tallyworks {name}"), **args)
    except _USER_ERRORS as error:
        raise SystemExit(f"tallyworks {name}: {error}") from error
    if result_df is not None:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
