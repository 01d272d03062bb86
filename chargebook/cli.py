"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from chargebook.analysis.editions import get_latest_prices
from chargebook.catalog import discover_queries
from chargebook.errors import JobError
from chargebook.functions.payers import (
    DEFAULT_PAYER_VOCABULARY,
    PayerRule,
    PayerVocabulary,
    vocabulary_from_json,
)
from chargebook.parsing.columns import classify_header_columns
from chargebook.parsing.inspection import inspect_file_structure
from chargebook.parsing.layouts import describe_files
from chargebook.plans import history, parse, refresh, reporting, sample, sources
from chargebook.plans.progress import log
from chargebook.provenance.registry import RegistryStore
from chargebook.session import build_session, get_local_mode_settings
from chargebook.sources import locations
from chargebook.sources.price_files import DownloadedFiles
from chargebook.sources.raw_files import watch_folder
from chargebook.sources.web import WebClient
from chargebook.storage.csv_sheets import VersionedCsv
from chargebook.storage.folders import write_parquet
from chargebook.storage.price_store import PriceStore, read_prices
from chargebook.streaming.arrivals import parse_arriving_files

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_OPTIONS = {
    "files": {
        "help": "a download folder, one file, or a .parquet table of files or records"
    },
    "folder": {"help": "the download folder"},
    "name": {"help": "a query that the list command shows"},
    "sql": {"nargs": "?", "help": "Spark SQL on the table charges"},
    "--columns": {
        "action": "store_true",
        "help": "list each header cell with its role and payer",
    },
    "--csv": {
        "metavar": "FOLDER",
        "help": "write the whole result here instead of showing it",
    },
    "--file": {"type": Path, "help": "read the SQL from this file"},
    "--force": {"action": "store_true", "help": "do again what is already done"},
    "--initial": {"help": "a CSV sheet or .parquet table to start a new registry from"},
    "--interval": {"help": "keep looking for files this often, such as '1 minute'"},
    "--into": {"help": "write to this store instead, leaving replaced rows behind"},
    "--latest": {
        "action": "store_true",
        "help": "use only each hospital's latest file",
    },
    "--limit": {
        "type": int,
        "default": reporting.MAX_DISPLAY_ROWS,
        "help": "rows to show",
    },
    "--only": {"help": "only names that contain this text, in any case"},
    "--out": {"required": True, "help": "the folder to write to"},
    "--parquet": {
        "metavar": "FOLDER",
        "help": "write the whole result here as Parquet",
    },
    "--pause": {
        "type": float,
        "default": WebClient.pause,
        "help": "seconds between requests",
    },
    "--payer-rules": {
        "type": Path,
        "help": "a JSON file of further payer rules and noise words",
    },
    "--payers": {
        "action": "store_true",
        "help": "list the payer names that no rule matched",
    },
    "--per-hospital": {
        "type": int,
        "default": sample.ROWS_PER_HOSPITAL,
        "help": "sample size",
    },
    "--registry": {
        "required": True,
        "help": "the folder with the editions of the registry",
    },
    "--responses": {
        "required": True,
        "help": "a Parquet table of landed pointer responses",
    },
    "--sites": {
        "required": True,
        "help": "the site list, a CSV sheet or .parquet table",
    },
    "--store": {"required": True, "help": "the folder of the stored tidy table"},
    "--tables": {"required": True, "help": "the folder that holds the input tables"},
    "--uploads": {"required": True, "help": "a Parquet table of uploaded sheets"},
}
_RESULT_OPTIONS = ("--limit", "--csv", "--parquet")
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


def _read_text(path: Path) -> str:
    try:
        return path.read_text(encoding="utf-8")
    except OSError as error:
        raise JobError(f"{path} cannot be read: {error.strerror}.") from error


def _load_payer_vocabulary(args: argparse.Namespace) -> PayerVocabulary:
    return (
        vocabulary_from_json(_read_text(args.payer_rules))
        if args.payer_rules
        else DEFAULT_PAYER_VOCABULARY
    )


def _load_payer_rules(args: argparse.Namespace) -> Sequence[PayerRule]:
    return _load_payer_vocabulary(args).rules


def _load_initial_registry(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return locations.load_registry(spark, args.initial) if args.initial else None


def _prices(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    prices = read_prices(spark, args.store)
    return get_latest_prices(prices) if args.latest else prices


@_command("visit", "--sites", "--responses", "--pause")
def _visit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch each site's pointer file and append the results to the responses table."""
    sites = locations.load_sites(spark, args.sites)
    sources.fetch_pointer_files(sites, args.responses, WebClient(args.pause))


@_command("discover", "--sites", "--responses", "--registry", "--initial")
def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the registry from each site's pointer file, preserving manual edits."""
    sites = locations.load_sites(spark, args.sites)
    responses = locations.load_input_table(spark, args.responses, "pointer_responses")
    sources.discover(
        sites,
        responses,
        RegistryStore(spark, args.registry),
        _load_initial_registry(spark, args),
    )


@_command("fetch", "folder", "--registry", "--initial", "--force", "--only", "--pause")
def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Download the included files that are still missing, and record them in the registry."""
    sources.fetch(
        spark,
        args.folder,
        RegistryStore(spark, args.registry),
        WebClient(args.pause),
        _load_initial_registry(spark, args),
        force=args.force,
        only=args.only,
    )


@_command("verify", "files", "--registry", "--initial", "--force", "--only")
def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record the path, size, checksum and detected format of downloaded files in the registry."""
    sources.verify_downloads(
        locations.load_raw_files(spark, args.files),
        RegistryStore(spark, args.registry),
        _load_initial_registry(spark, args),
        force=args.force,
        only=args.only,
        raw_folder=args.files,
    )


@_command("import-sheets", "--uploads", "--registry")
def _import_sheets(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import manually edited sheets as a new version of the registry."""
    uploads = locations.load_input_table(spark, args.uploads, "registry_uploads")
    sources.import_uploads(uploads, RegistryStore(spark, args.registry))


@_command("inspect", "files", "--columns", *_RESULT_OPTIONS)
def _inspect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the metadata, layout, payers and unknown columns of price files."""
    files = DownloadedFiles(locations.load_raw_files(spark, args.files))
    parse.require_files(files)
    if args.columns:
        return classify_header_columns(describe_files(files)).orderBy(
            "source_file", "column_no"
        )
    return inspect_file_structure(files).orderBy("file_name")


@_command("profile", "files", *_RESULT_OPTIONS)
def _profile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count the rows and columns of price files."""
    profiles = parse.profile(files=locations.load_price_files(spark, args.files))
    return profiles.drop("origin").orderBy("file_name")


@_command("parse", "files", "--store", "--force", "--only", "--payer-rules")
def _parse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest CSV, text and zip price files into the stored tidy table."""
    files = locations.load_price_files(spark, args.files)
    parse.require_files(files.named_like(args.only))
    parse.parse_files(
        files,
        PriceStore(spark, args.store),
        args.force,
        args.only,
        _load_payer_rules(args),
    )


@_command("parse-json", "files", "--store", "--force", "--payer-rules")
def _parse_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest JSON price files into the stored tidy table."""
    files = locations.load_raw_files(spark, args.files)
    parse.parse_json_files(
        files, PriceStore(spark, args.store), args.force, _load_payer_rules(args)
    )


@_command("watch", "folder", "--store", "--interval", "--payer-rules")
def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest price files into the stored tidy table as they land in a folder."""
    file_stream = watch_folder(spark, args.folder)
    parse_arriving_files(
        file_stream,
        PriceStore(spark, args.store),
        args.interval,
        _load_payer_rules(args),
    )


@_command("renormalise", "--store", "--into", "--payer-rules")
def _renormalise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the current normalisation rules to the stored prices without reparsing."""
    target = PriceStore(spark, args.into or args.store)
    parse.renormalise(read_prices(spark, args.store), target, _load_payer_rules(args))


@_command("history", "--store", "--payers", "--csv", "--parquet")
def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Show the per-file results of every parse run."""
    reports = PriceStore(spark, args.store).reports.read()
    run_history = history.get_run_history(reports).orderBy("run_no", "file_name")
    result = history.rank_unrecognised_payers(reports) if args.payers else run_history
    return result if args.csv or args.parquet else reporting.print_all(result)


@_command("compact", "--store", *_RESULT_OPTIONS)
def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the stored tidy table into a data folder containing only its current rows."""
    return parse.compact(PriceStore(spark, args.store)).orderBy(
        "source_file", "rate_type"
    )


@_command("report", "--store", "--latest", *_RESULT_OPTIONS)
def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Summarise the stored tidy table with one row per hospital."""
    return reporting.report_hospitals(_prices(spark, args))


@_command("query", "sql", "--file", "--store", "--latest", *_RESULT_OPTIONS)
def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL against the stored tidy table, which is called charges."""
    if bool(args.sql) == bool(args.file):
        raise JobError("Give the SQL either as text or with --file.")
    return reporting.run_sql(_prices(spark, args), args.sql or _read_text(args.file))


@_command("validate", "--store", "--out", *_RESULT_OPTIONS)
def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Count rule violations in the tidy table and export the invalid rows."""
    counts = reporting.validate(read_prices(spark, args.store), args.out)
    return counts.orderBy("n_invalid", "source_file", ascending=[False, True])


@_command("sample", "files", "--out", "--per-hospital", "--payer-rules")
def _sample(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the first price rows for each hospital as CSV."""
    files = locations.load_price_files(spark, args.files)
    parse.require_files(files)
    sample.export_sample(
        files, VersionedCsv(spark, args.out), args.per_hospital, _load_payer_rules(args)
    )


@_command(
    "refresh",
    *("files", "--sites", "--responses", "--initial", "--out", "--payer-rules"),
    *_RESULT_OPTIONS,
)
def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run discovery, verification, parsing, reporting and sampling in order."""
    return refresh.refresh(
        locations.load_sites(spark, args.sites),
        locations.load_input_table(spark, args.responses, "pointer_responses"),
        _load_initial_registry(spark, args),
        locations.load_raw_files(spark, args.files),
        args.out,
        raw_folder=args.files,
        rules=_load_payer_rules(args),
    )


@_command("run", "name", "--tables", "--payer-rules", *_RESULT_OPTIONS)
def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    queries = discover_queries()
    if args.name not in queries:
        raise JobError(
            f"There is no query named {args.name}. The list command shows them all."
        )
    query = queries[args.name]
    if "payers" in inspect.signature(query).parameters:
        return query(spark, args.tables, payers=_load_payer_vocabulary(args))
    if args.payer_rules:
        raise JobError(
            f"{args.name} applies no payer rules. Renormalise the stored prices first."
        )
    return query(spark, args.tables)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargebook", description="Hospital prices on Spark."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with this many cores"
    )
    parser.add_argument("--memory", default="4g", help="the memory to use with --cores")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def _start_session(args: argparse.Namespace) -> SparkSession:
    return build_session(
        get_local_mode_settings(args.cores, args.memory) if args.cores else None
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(discover_queries().items()):
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    command, _ = _COMMANDS[args.command]
    try:
        result = command(SparkSession.getActiveSession() or _start_session(args), args)
        if result is not None and args.parquet:
            write_parquet(result, args.parquet)
        elif result is not None:
            reporting.write_or_show(result, args.csv, args.limit)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
