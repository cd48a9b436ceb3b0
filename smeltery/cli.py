"""Load, check and query a warehouse from the command line."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery import schemas
from smeltery.plans import refresh, update, upkeep
from smeltery.plans.loading import LoadError, load_log
from smeltery.quality import profiles, suites
from smeltery.queries.catalog import all_queries
from smeltery.runtime import snapshot
from smeltery.session import build_session, build_local_session
from smeltery.sources.tables import Tables, read_deliveries
from smeltery.sources.warehouse import Warehouse

EXIT_LOAD_FAILED = 1
EXIT_CHECKS_FAILED = 3

_OPTIONS = {
    "--warehouse": {"required": True, "help": "the folder that holds the layers"},
    "--prefix": {
        "default": "",
        "help": "put before the namespaces bronze, silver and gold",
    },
    "--cores": {
        "type": int,
        "help": "run on this many cores of this machine, not on a cluster",
    },
    "--source": {"required": True, "help": "the folder of extract files"},
    "--max-rejects": {
        "type": int,
        "help": "load nothing of a file with more bad lines",
    },
    "--optional": {
        "nargs": "+",
        "default": [],
        "choices": list(schemas.BRONZE),
        "help": "tables that are emptied, instead of failing the load, if they have no extract",
    },
    "--deliveries": {
        "required": True,
        "help": "the folder of the three Parquet delta tables",
    },
    "--if-stale": {
        "action": "store_true",
        "help": "only if silver was loaded since the last time",
    },
    "--sources": {
        "action": "store_true",
        "help": "check the raw bronze tables instead",
    },
    "--load-time": {
        "type": datetime.fromisoformat,
        "help": "an ISO date and time; default now",
    },
    "--strict-dates": {"action": "store_true", "help": "fail on an impossible date"},
    "--data": {"required": True, "help": "the folder of Parquet source tables"},
    "--output": {
        "help": "write all rows as Parquet to this new folder instead of showing some"
    },
    "--show": {"type": int, "default": 40, "help": "how many rows to show"},
    "check": {"help": "the name of a check, or 'silver' for all checks of that layer"},
    "profile": {"choices": list(profiles.PROFILES)},
    "statement": {
        "help": "a Spark SQL query, such as 'SELECT * FROM gold.dim_products'"
    },
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "name",
        "help": "see the list command",
    },
}


def _get_session(args: argparse.Namespace) -> SparkSession:
    return build_local_session(args.cores) if args.cores else build_session()


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(args), args.warehouse, args.prefix)


def _read_stored_layers(args: argparse.Namespace) -> tuple[Tables, Tables]:
    warehouse = _open_warehouse(args)
    return Tables(warehouse.bronze.read), Tables(warehouse.silver.read)


def _get_required_tables(args: argparse.Namespace) -> list[str]:
    return [table for table in schemas.BRONZE if table not in args.optional]


def _emit(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)


def _init(args: argparse.Namespace) -> None:
    """Create the namespaces and their declared tables, keeping any stored rows."""
    _open_warehouse(args).register()


def _load_bronze(args: argparse.Namespace) -> None:
    """Overwrite the bronze tables from the extract files."""
    refresh.load_bronze(
        _open_warehouse(args), args.source, args.max_rejects, _get_required_tables(args)
    )


def _load_silver(args: argparse.Namespace) -> None:
    """Overwrite the silver tables from bronze."""
    refresh.load_silver(
        _open_warehouse(args), args.load_time, strict_dates=args.strict_dates
    )


def _publish_gold(args: argparse.Namespace) -> None:
    """Overwrite the star schema from silver."""
    publish = upkeep.publish_if_stale if args.if_stale else refresh.publish_gold
    publish(_open_warehouse(args))


def _refresh(args: argparse.Namespace) -> None:
    """Load bronze, silver and gold, then store the results of the quality suites."""
    options = (
        args.load_time,
        args.max_rejects,
        args.strict_dates,
        _get_required_tables(args),
    )
    refresh.refresh_warehouse(_open_warehouse(args), args.source, *options)


def _update(args: argparse.Namespace) -> None:
    """Merge incremental deliveries into silver and publish the star schema."""
    warehouse = _open_warehouse(args)
    read_table = partial(read_deliveries, warehouse.spark, args.deliveries)
    deliveries = {table: read_table(table) for table in update.MERGED_TABLES}
    update.update_warehouse(warehouse, deliveries, args.load_time)


def _recreate(args: argparse.Namespace) -> None:
    """Rebuild silver and gold with their declared schemas and show how each column changed."""
    _emit(upkeep.recreate_layouts(_open_warehouse(args), args.load_time), args)


def _drift(args: argparse.Namespace) -> None:
    """Show whether gold is stale, and by how many rows it differs from a fresh build."""
    _emit(upkeep.gold_drift(_open_warehouse(args)), args)


def _maintain(args: argparse.Namespace) -> None:
    """Compact small files and list orphaned folders."""
    for folder in upkeep.maintain_warehouse(_open_warehouse(args)):
        print(folder)


def _check(args: argparse.Namespace) -> int:
    """Run the silver and gold quality suites; the exit status is 3 if any check fails."""
    as_of = args.load_time or datetime.now()
    if args.sources:
        results = snapshot(suites.run_source_suite(*_read_stored_layers(args), as_of))
    else:
        results = refresh.check_warehouse(_open_warehouse(args), as_of)
    _emit(results, args)
    return 0 if results.filter("NOT passed").isEmpty() else EXIT_CHECKS_FAILED


def _findings(args: argparse.Namespace) -> None:
    """Show the rows in the stored tables that fail a given check."""
    _emit(
        suites.run_check(
            _open_warehouse(args), args.check, args.load_time or datetime.now()
        ),
        args,
    )


def _profile(args: argparse.Namespace) -> None:
    """Show a data profile of the stored tables."""
    _emit(profiles.PROFILES[args.profile](*_read_stored_layers(args)), args)


def _log(args: argparse.Namespace) -> None:
    """Show the row count, duration and any error of past loads, newest first."""
    _emit(load_log(_open_warehouse(args)).orderBy("started_at", ascending=False), args)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse tables."""
    warehouse = _open_warehouse(args)
    warehouse.register()
    _emit(warehouse.spark.sql(args.statement), args)


def _query(args: argparse.Namespace) -> None:
    """Run a predefined query on a folder of source tables."""
    _emit(all_queries()[args.name](_get_session(args), args.data), args)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{query.__doc__}")


def _parser() -> argparse.ArgumentParser:
    common_opts = ("--warehouse", "--prefix", "--cores")
    output_opts = ("--output", "--show")
    source_opts = ("--source", "--max-rejects", "--optional")
    cleaning_opts = ("--load-time", "--strict-dates")
    commands: dict[str, tuple[Callable, Sequence[str]]] = {
        "refresh": (_refresh, (*common_opts, *source_opts, *cleaning_opts)),
        "init": (_init, common_opts),
        "load-bronze": (_load_bronze, (*common_opts, *source_opts)),
        "load-silver": (_load_silver, (*common_opts, *cleaning_opts)),
        "publish-gold": (_publish_gold, (*common_opts, "--if-stale")),
        "update": (_update, (*common_opts, "--deliveries", "--load-time")),
        "recreate": (_recreate, (*common_opts, "--load-time", *output_opts)),
        "maintain": (_maintain, common_opts),
        "drift": (_drift, (*common_opts, *output_opts)),
        "check": (_check, (*common_opts, "--sources", "--load-time", *output_opts)),
        "profile": (_profile, ("profile", *common_opts, *output_opts)),
        "findings": (_findings, ("check", *common_opts, "--load-time", *output_opts)),
        "log": (_log, (*common_opts, *output_opts)),
        "sql": (_sql, ("statement", *common_opts, *output_opts)),
        "query": (_query, ("name", "--data", "--cores", *output_opts)),
        "list": (_list, ()),
    }
    parser = argparse.ArgumentParser(prog="smeltery", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in commands.items():
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for option in options:
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("smeltery").setLevel(logging.INFO)
    try:
        return args.run(args) or 0
    except (LoadError, LookupError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return EXIT_LOAD_FAILED
