"""The command line. Commands that change the warehouse only preview unless given ``--run``."""

import argparse
import logging
import sys
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import batched, chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.plans import audits
from matricula.plans.feeds import FEEDS
from matricula.plans.fetch import fetch_folder
from matricula.plans.load import LAYERS, ORPHAN_POLICIES, LoadOptions, load_warehouse
from matricula.plans.master.load import store_outline
from matricula.plans.master.report import parse_outline
from matricula.plans.master.report_export import export_report
from matricula.plans.nightly import run_nightly_load
from matricula.plans.runs import StepResult
from matricula.plans.staging import StagingMode
from matricula.plans.views import FILE_FORMATS, export_rows, export_view, register_views
from matricula.session import build_session
from matricula.sources.exports import BACHELOR, EXPORTS_BY_FEED
from matricula.sources.plain_csv import read_csv
from matricula.sources.warehouse import Warehouse
from matricula.streaming.folder_staging import load_dropped_files

_PAGE_SIZE = 300


def _print_rows(df: DataFrame) -> None:
    """Print all rows with a header on each page, fetching one partition at a time."""
    pages = batched(df.toLocalIterator(), _PAGE_SIZE)
    for page in chain([next(pages, ())], pages):
        lines = [df.columns, *([_format_cell(cell) for cell in row] for row in page)]
        widths = [max(map(len, column)) for column in zip(*lines)]
        lines.insert(1, ["-" * width for width in widths])
        print(
            *(f"|{'|'.join(map(str.ljust, line, widths))}|" for line in lines),
            "",
            sep="\n",
        )


def _format_cell(cell: object) -> str:
    """Format a cell as a single line, escaping non-printable characters."""
    text = "NULL" if cell is None else str(cell)
    return "".join(char if char.isprintable() else ascii(char)[1:-1] for char in text)


def _report_results(feed: str, results: Iterable[StepResult]) -> int:
    """Print each step's result and return the exit code."""
    failed = False
    for result in results:
        print(
            f"{feed} {result.layer} {result.step}: {result.status} {result.error or ''}".rstrip()
        )
        failed |= result.error is not None
    return int(failed)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    options = LoadOptions(args.on_orphan, args.outbox, args.database, args.change_log)
    return options if args.run else options.for_rehearsal()


def _cmd_fetch(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """stage the files in a feed's drop folders"""
    options = {"run": args.run, "strict": args.strict, "staging": args.staging}
    report = fetch_folder(warehouse, args.feed, args.folder, args.date, **options)
    _print_rows(report.files.filter("NOT loaded OR missing IS NOT NULL"))
    _print_rows(report.counts)
    return 0


def _cmd_load(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """take a feed from staging through the typed, dimensional and mart layers"""
    landed_exports = EXPORTS_BY_FEED[args.feed] if args.exports else ()
    report = load_warehouse(
        warehouse,
        FEEDS[args.feed],
        args.date,
        exports={
            export: export.read(warehouse.spark, args.exports)
            for export in landed_exports
        },
        layer=args.layer,
        run=args.run,
        staging=args.staging,
        run_id=args.run_id,
        stop_after=args.stop_after,
        options=_build_load_options(args),
    )
    for preview_df in (report.preview, report.impact):
        if preview_df is not None:
            _print_rows(preview_df)
    return _report_results(args.feed, report.steps)


def _cmd_night(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """fetch and load both feeds, retrying failed steps"""
    folders = {feed: folder for feed in FEEDS if (folder := getattr(args, feed))}
    if not folders:
        raise ValueError(
            "Name the drop folders of at least one feed, with --bak or --mag"
        )
    results_by_feed = run_nightly_load(
        warehouse if args.run else warehouse.sandbox(),
        folders,
        args.date,
        staging=args.staging,
        run_id=args.run_id,
        retry_delay=args.retry_delay,
        options=_build_load_options(args),
        replay=args.replay,
    )
    return max(
        _report_results(feed, results) for feed, results in results_by_feed.items()
    )


def _cmd_stream(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """load only the bachelor files that are new since the last such run"""
    target = warehouse if args.run else warehouse.sandbox()
    return _report_results(
        BACHELOR, load_dropped_files(target, args.folder, args.date).steps
    )


def _cmd_outline(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """set the outline of the daily master report from a CSV file of row_num and label"""
    raw_df = read_csv(
        warehouse.spark, args.file, {"row_num": "string", "label": "string"}
    )
    outline_df = raw_df.select(F.monotonically_increasing_id().alias("row_id"), "*")
    _print_rows(parse_outline(outline_df))
    if args.run:
        store_outline(warehouse, outline_df)
    return 0


def _cmd_export(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """write a day's master report as a CSV file"""
    print(
        export_report(warehouse, args.date, args.folder) or f"No report for {args.date}"
    )
    return 0


def _cmd_audit(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """show a feed's row counts and quarantined rows, and check key integrity"""
    feed = FEEDS[args.feed]
    _print_rows(feed.row_counts(warehouse).orderBy("table_name"))
    _print_rows(audits.summarize_quarantine(warehouse, feed).orderBy("table_name"))
    violations = audits.check_integrity(warehouse, feed).filter("value > 0").collect()
    for violation in violations:
        print(f"{violation.table_name}: {violation.value} {violation.check_name}")
    return int(bool(violations))


def _cmd_compact(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """rewrite a feed's keyed tables without their superseded rows"""
    feed = FEEDS[args.feed]
    for name in (*feed.tables, *feed.working_tables):
        print(f"{name}: {len(warehouse.table(name).state().writes)} writes")
    if args.run:
        feed.compact(warehouse)
    return 0


def _cmd_table(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """write all rows of a stored table, such as bak/file_log or mag/change_log, to a new folder"""
    export_rows(warehouse.read(args.name), args.folder, args.format)
    return 0


def _cmd_sql(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """run a SQL query over the views"""
    register_views(warehouse)
    result_df = warehouse.spark.sql(args.query)
    if args.out:
        export_rows(result_df, args.out, args.format)
    else:
        _print_rows(result_df)
    return 0


def _view(warehouse: Warehouse, args: argparse.Namespace) -> int:
    """write all rows of a view to a new folder"""
    export_view(warehouse, args.name, args.folder, args.format)
    return 0


_ARGUMENTS = {
    "feed": {"choices": FEEDS},
    "folder": {},
    "file": {},
    "query": {},
    "name": {},
    "--out": {
        "metavar": "FOLDER",
        "help": "write the rows there instead of printing them",
    },
    "--format": {"choices": FILE_FORMATS, "default": "parquet"},
    "--on-orphan": {"choices": ORPHAN_POLICIES, "default": "quarantine"},
    "--outbox": {"metavar": "FOLDER", "help": "export the daily master report there"},
    "--database": {"help": "publish the views in this database of the Spark catalog"},
    "--change-log": {
        "action": "store_true",
        "help": "list each changed member and fact",
    },
    "--replay": {
        "action": "store_true",
        "help": "ignore files modified after the date",
    },
    "--date": {
        "type": date.fromisoformat,
        "default": date.today(),
        "help": "today by default",
    },
    "--run": {"action": "store_true", "help": "write to the warehouse"},
    "--strict": {"action": "store_true", "help": "fail on an unreadable file"},
    "--staging": {
        "type": StagingMode,
        "choices": list(StagingMode),
        "default": StagingMode.APPEND,
    },
    "--layer": {"choices": LAYERS, "default": "all"},
    "--exports": {
        "metavar": "DIR",
        "help": "a folder of landed Parquet exports to stage first",
    },
    "--run-id": {"help": "name the run, or resume the run of this name"},
    "--stop-after": {"metavar": "STEP", "help": "end the run after this step"},
    "--retry-delay": {"type": float, "default": 600.0, "metavar": "SECONDS"},
    "--bak": {"metavar": "FOLDER", "help": "the bachelor drop folders"},
    "--mag": {"metavar": "FOLDER", "help": "the master drop folders"},
}

_LOAD_FLAGS = (
    "--date --run --staging --run-id --on-orphan --outbox --database --change-log"
)
_COMMANDS = {
    "fetch": (_cmd_fetch, "feed folder --date --run --strict --staging"),
    "load": (_cmd_load, f"feed {_LOAD_FLAGS} --layer --exports --stop-after"),
    "night": (_cmd_night, f"--bak --mag {_LOAD_FLAGS} --retry-delay --replay"),
    "stream": (_cmd_stream, "folder --date --run"),
    "outline": (_cmd_outline, "file --run"),
    "export": (_cmd_export, "folder --date"),
    "audit": (_cmd_audit, "feed"),
    "compact": (_cmd_compact, "feed --run"),
    "table": (_cmd_table, "name folder --format"),
    "sql": (_cmd_sql, "query --out --format"),
    "view": (_view, "name folder --format"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="matricula", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder of the stored tables"
    )
    parser.add_argument(
        "--buckets", type=int, help="buckets for each new or compacted keyed table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("matricula").setLevel(logging.INFO)
    try:
        return args.action(
            Warehouse(build_session(), args.warehouse, args.buckets), args
        )
    except (FileNotFoundError, ValueError) as error:
        print(f"matricula: {error}", file=sys.stderr)
        return 1
