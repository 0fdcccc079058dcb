"""Load and query the warehouse. Exits with status 1 if a job is rejected or a source is missing."""

import argparse
import inspect
import logging
import warnings
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from burdenhouse.catalog import get_all_queries
from burdenhouse.errors import BurdenhouseError, RejectedLoadWarning
from burdenhouse.model import PAIR_NAMES, PAIRS, Pair
from burdenhouse.plans.feed.upsert import RUNS_TABLE, upsert_records
from burdenhouse.plans.warehouse.analysis import analyse
from burdenhouse.plans.warehouse.load import Warehouse, load_warehouse
from burdenhouse.plans.warehouse.views import query_published, register_views
from burdenhouse.session import build_session
from burdenhouse.sinks.store import TableStore
from burdenhouse.sources.dump_layouts import DUMP_COUNTRIES
from burdenhouse.sources.exports import ESTIMATE_KINDS
from burdenhouse.sources.raw_files import PlainFiles, PackedFiles
from burdenhouse.sources.tables import read_checked_table
from burdenhouse.streaming.attribution import MATCHES
from burdenhouse.streaming.feed import FACTS
from burdenhouse.streaming.raw_files import LOCATION_DEATHS

log = logging.getLogger(__name__)

# Streaming results stored as change logs. SQL queries should see their merged state.
_INCREMENTAL_TABLES = (FACTS, LOCATION_DEATHS, MATCHES)

# Options that `run` forwards to a query with a parameter of the same name.
_QUERY_OPTIONS = ("output", "strict", "pair", "country", "year", "statement")


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("burdenhouse").setLevel(logging.INFO)
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("error", RejectedLoadWarning)
            arguments.command(arguments)
    except BurdenhouseError as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="burdenhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    refresh = add_command("refresh", _run_refresh)
    refresh.add_argument("warehouse", help="the warehouse's folder; created if absent")
    refresh.add_argument(
        "--packed", metavar="DIR", help="folder with dump_files and csv_files"
    )
    refresh.add_argument(
        "--strict", action="store_true", help="stop on unreadable rows"
    )

    pack = add_command("pack", _run_pack)
    pack.add_argument(
        "data", help="the folder in which to create dump_files and csv_files"
    )

    for subparser in (refresh, pack):
        for code in DUMP_COUNTRIES:
            subparser.add_argument(
                f"--{code.lower()}", dest=code, metavar="PATH", help="SQL dumps"
            )
        for kind in ESTIMATE_KINDS:
            subparser.add_argument(
                f"--che-{kind}", dest=kind, metavar="PATH", help="CSV exports"
            )

    sql = add_command("sql", _run_sql)
    sql.add_argument(
        "warehouse", help="the folder of a warehouse, or of any job's output"
    )
    sql.add_argument("statement")
    sql.add_argument(
        "--version", type=int, help="an earlier version instead of the current one"
    )

    run = add_command("run", _run)
    run.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="as given by `list`"
    )
    run.add_argument("data", help="the folder of the input tables, or of a warehouse")
    run.add_argument(
        "--output", metavar="DIR", help="where a job that writes keeps its tables"
    )
    run.add_argument(
        "--strict", action="store_const", const=True, help="stop on unreadable rows"
    )
    run.add_argument(
        "--statement", metavar="SQL", help="what warehouse_adhoc_sql is to answer"
    )

    analysis = add_command("analyse", _run_analyse)
    analysis.add_argument("warehouse", help="the warehouse's folder")

    for subparser in (run, analysis):
        subparser.add_argument(
            "--pair", type=_get_pair, help=f"one of {', '.join(PAIR_NAMES)}"
        )
        subparser.add_argument("--country", metavar="CODE")
        subparser.add_argument("--year", type=int)

    merge = add_command("merge", _run_merge)
    merge.add_argument(
        "warehouse", help="the folder of a warehouse that is kept by region"
    )
    merge.add_argument("delivery", help="a folder with burden_records")
    merge.add_argument(
        "--run", required=True, help="the name under which the run is listed"
    )

    stale = add_command("stale", _run_stale)
    stale.add_argument(
        "store", help="the folder of a warehouse, or of any job's output"
    )
    stale.add_argument(
        "--keep", type=int, default=10, help="how many versions to keep readable"
    )

    add_command("list", _run_list)
    for subparser in (refresh, sql, run, analysis, merge):
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many rows to print"
        )
        subparser.add_argument(
            "--save", metavar="DIR", help="write the whole result as Parquet"
        )
    return parser


def _get_pair(name: str) -> Pair:
    return PAIRS[PAIR_NAMES.index(name)]


def _write_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(arguments.rows, truncate=False)


def _get_source_paths(arguments: argparse.Namespace) -> dict[str, str]:
    values = vars(arguments)
    return {
        name: values[name]
        for name in (*DUMP_COUNTRIES, *ESTIMATE_KINDS)
        if values[name]
    }


def _run_refresh(arguments: argparse.Namespace) -> None:
    """Reload the warehouse from the raw files, then print its report and row counts."""
    spark = build_session()
    paths = _get_source_paths(arguments)
    if arguments.packed and paths:
        raise BurdenhouseError(
            "give either --packed or the paths of the single sources"
        )
    files = (
        PackedFiles(spark, arguments.packed)
        if arguments.packed
        else PlainFiles(spark, paths)
    )
    warehouse = load_warehouse(
        files, TableStore(spark, arguments.warehouse), arguments.strict
    )
    _write_or_show(warehouse.report, arguments)
    warehouse.row_counts.show(truncate=False)


def _run_pack(arguments: argparse.Namespace) -> None:
    """Compact small raw files into the two tables that the named queries read."""
    PlainFiles(build_session(), _get_source_paths(arguments)).pack(arguments.data)


def _run_sql(arguments: argparse.Namespace) -> None:
    """Run a SQL statement against published tables."""
    store = TableStore(build_session(), arguments.warehouse)
    version = store.version(arguments.version) if arguments.version else store.current()
    register_views(
        {
            table.name: table.read(version)
            for table in _INCREMENTAL_TABLES
            if table.changes in version
        }
    )
    _write_or_show(query_published(version, arguments.statement), arguments)


def _run(arguments: argparse.Namespace) -> None:
    """Run one of the named queries."""
    query_fn = get_all_queries()[arguments.name]
    values = vars(arguments)
    parameters = inspect.signature(query_fn).parameters
    options = {
        name: values[name] for name in _QUERY_OPTIONS if values[name] is not None
    }
    if unsupported := options.keys() - parameters.keys():
        raise BurdenhouseError(f"{arguments.name} takes no --{min(unsupported)}")
    if "output" in parameters and not arguments.output:
        raise BurdenhouseError(
            f"{arguments.name} writes tables: say where with --output"
        )
    _write_or_show(query_fn(build_session(), arguments.data, **options), arguments)


def _run_analyse(arguments: argparse.Namespace) -> None:
    """Analyse the current warehouse version by pair, country and year."""
    warehouse = Warehouse.of(TableStore(build_session(), arguments.warehouse).current())
    _write_or_show(
        analyse(warehouse, arguments.pair, arguments.country, arguments.year), arguments
    )


def _run_merge(arguments: argparse.Namespace) -> None:
    """Upsert a batch of records into a warehouse, then print the run history."""
    spark = build_session()
    records_df = read_checked_table(spark, arguments.delivery, "burden_records")
    version = upsert_records(
        records_df, TableStore(spark, arguments.warehouse), arguments.run
    )
    _write_or_show(version.read(RUNS_TABLE).orderBy("run", "pair"), arguments)


def _run_stale(arguments: argparse.Namespace) -> None:
    """Print the paths not referenced by a store's latest versions, without deleting them."""
    for path in TableStore(build_session(), arguments.store).stale_paths(
        arguments.keep
    ):
        print(path)


def _run_list(_: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name:31} {query_fn.__doc__.splitlines()[0]}")
