"""Command-line interface: `python -m tapewell <command>`. Commands exit with status 1 if an output was not written."""

import argparse
import inspect
import logging
import os
import tempfile
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from tapewell import queries
from tapewell.formats import TAPE_FORMATS
from tapewell.jobs.publishing import publish_view
from tapewell.jobs.refresh import FULL_REFRESH_OUTPUTS, full_refresh
from tapewell.jobs.repair import repair_tape
from tapewell.jobs.resumable import STEP_NAMES, refresh_data
from tapewell.jobs.site import PipelineContext
from tapewell.plans.views import VIEWS
from tapewell.session import build_session
from tapewell.settings import Settings, environment_variable
from tapewell.sources.scratch import LOCAL_SCRATCH_VARIABLE

FORMATS = {tape_format.name: tape_format for tape_format in TAPE_FORMATS}


class UsageError(Exception):
    """Raised when command-line arguments are invalid or incompatible."""


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tapewell").setLevel(logging.INFO)
    os.environ.setdefault(LOCAL_SCRATCH_VARIABLE, f"file://{tempfile.gettempdir()}")
    try:
        return args.run(args)
    except UsageError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "TABLE_OR_VIEW_NOT_FOUND"):
            raise
        parser.exit(1, f"{parser.prog}: {str(error).splitlines()[0]}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapewell", description="Turn mainframe oil tapes into analytics tables."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    common = argparse.ArgumentParser(add_help=False)
    for name in Settings.names():
        common.add_argument(
            f"--{name.replace('_', '-')}",
            help=f"required, here or as {environment_variable(name)}",
        )
    common.add_argument(
        "--drop-partial-records",
        action="store_true",
        help="accept flat files whose end is cut off",
    )

    command = commands.add_parser(
        "full-refresh",
        parents=[common],
        help="load all tapes; publish tables and views",
    )
    command.set_defaults(run=_full_refresh)

    command = commands.add_parser(
        "refresh", parents=[common], help="refresh the data; resumes after a stop"
    )
    command.add_argument(
        "--run-id",
        required=True,
        help="names the delivery; steps finished under it are kept",
    )
    command.add_argument(
        "--only",
        nargs="+",
        choices=STEP_NAMES,
        default=STEP_NAMES,
        help="the steps to run",
    )
    command.set_defaults(run=_refresh)

    command = commands.add_parser(
        "publish-views", parents=[common], help="create or replace the dashboard views"
    )
    command.add_argument(
        "--only",
        nargs="+",
        choices=list(VIEWS),
        default=list(VIEWS),
        help="the views to publish",
    )
    command.add_argument(
        "--source-table",
        help="read this warehouse table in place of the views' usual source",
    )
    command.set_defaults(run=_publish_views)

    command = commands.add_parser(
        "repair", help="salvage the records of a flat tape that lost or gained bytes"
    )
    command.add_argument("format", choices=list(FORMATS), help="the kind of tape")
    command.add_argument("damaged", help="the damaged file, or folder of files")
    command.add_argument(
        "repaired", help="the folder to write the recovered records to"
    )
    command.set_defaults(run=_repair)

    command = commands.add_parser("list", help="list the named queries")
    command.set_defaults(run=_list_queries)

    command = commands.add_parser(
        "query", help="run a named query over a folder of tables"
    )
    command.add_argument("name", help="one of the names that `list` shows")
    command.add_argument(
        "--data-dir", required=True, help="the folder of tapes and decoded tables"
    )
    command.add_argument(
        "--output-dir", help="keep what the query writes here, not in scratch space"
    )
    command.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of showing it",
    )
    command.add_argument(
        "--show", type=int, default=20, help="the number of rows to show (default 20)"
    )
    command.set_defaults(run=_run_query)
    return parser


def _full_refresh(args: argparse.Namespace) -> int:
    result = full_refresh(_build_context(args))
    for name in FULL_REFRESH_OUTPUTS:
        print(f"{name}: {'written' if name in result.written else 'not written'}")
    return 0 if result.verdict.passed else 1


def _refresh(args: argparse.Namespace) -> int:
    outcomes = refresh_data(_build_context(args), args.run_id, args.only)
    for name, outcome in outcomes.items():
        print(f"{name}: {outcome.status.value}")
    return 0 if all(outcome.is_finished for outcome in outcomes.values()) else 1


def _publish_views(args: argparse.Namespace) -> int:
    if args.source_table and len({VIEWS[name].source_table for name in args.only}) > 1:
        raise UsageError(
            "--source-table needs --only with views that share their source"
        )
    warehouse = _build_context(args).warehouse
    for name in args.only:
        publish_view(warehouse, name, args.source_table)
    return 0


def _repair(args: argparse.Namespace) -> int:
    repair_tape(
        build_session(), args.damaged, args.repaired, FORMATS[args.format]
    ).show(truncate=False)
    return 0


def _list_queries(args: argparse.Namespace) -> int:
    for name, query in queries.catalog().items():
        print(f"{name:<30} {inspect.getdoc(query).splitlines()[0]}")
    return 0


def _run_query(args: argparse.Namespace) -> int:
    query = queries.catalog().get(args.name)
    if query is None:
        raise UsageError(
            f"no query is named {args.name!r}; `tapewell list` shows them all"
        )
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    if options and "output_dir" not in inspect.signature(query).parameters:
        raise UsageError(
            f"{args.name} writes no outputs; use --save to keep its result"
        )
    result = query(build_session(), args.data_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)
    return 0


def _build_context(args: argparse.Namespace) -> PipelineContext:
    try:
        settings = Settings.from_environment(
            **{name: getattr(args, name) for name in Settings.names()}
        )
    except ValueError as error:
        raise UsageError(str(error)) from error
    return PipelineContext(build_session(), settings, args.drop_partial_records)
