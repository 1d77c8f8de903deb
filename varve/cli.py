"""Run loads and reports. Commands joined by the word "then" share one session and stop at the first failure."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from itertools import groupby
from zoneinfo import ZoneInfo

from pyspark.sql.functions import col

from varve.functions.times import INGEST_ZONE
from varve.plans.companies import jobs as companies
from varve.plans.companies import maintenance
from varve.plans.companies.lookups import Lookups
from varve.plans.countries import jobs as countries
from varve.plans.currencies import jobs as currencies
from varve.plans.customers import jobs as customers
from varve.plans.dimensions import load_scd2_between_tables
from varve.plans.layers.bootstrap import bootstrap, dim_company, dim_currency
from varve.plans.layers.loading import load_landing_files
from varve.plans.listings import jobs as listings
from varve.plans.profiles import jobs as profiles
from varve.plans.responses import extracts
from varve.plans.responses import jobs as responses
from varve.queries import QUERIES
from varve.session import build_session
from varve.sources.datasets import DATASET_SCHEMAS, read_source
from varve.sources.deliveries import read_screener_csv
from varve.sources.service import FetchPolicy, UrlClient
from varve.storage import scratch
from varve.storage.compaction import TARGET_FILE_BYTES, compact
from varve.storage.lakehouse import LAYERS, Lakehouse
from varve.storage.table import Table
from varve.streaming.jobs import STREAMS


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the whole command line, then run its commands in order."""
    parser = _build_parser()
    tokens = sys.argv[1:] if argv is None else argv
    first, *rest = [
        list(group)
        for is_separator, group in groupby(tokens, "then".__eq__)
        if not is_separator
    ] or [[]]
    first_step = parser.parse_args(first)
    global_options = {
        name: getattr(first_step, name) for name in ("base", "prefix", "run_time")
    }
    steps = [
        first_step,
        *(parser.parse_args(group, Namespace(**global_options)) for group in rest),
    ]
    if any(step.base is None and step.run not in (_list, _query) for step in steps):
        parser.error("--base is required for every command but list and query")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("varve").setLevel(logging.INFO)
    for step in steps:
        with scratch.scope():
            step.run(step)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="varve", description=__doc__)
    parser.add_argument(
        "--base", help="the location of the landing zone and the layer databases"
    )
    parser.add_argument(
        "--prefix", default="", help="what this environment's database names start with"
    )
    parser.add_argument(
        "--run-time",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time, in UTC unless it says so; default now",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable[[Namespace], None], *positionals: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", _list)
    query_parser = add_command("query", _query)
    query_parser.add_argument("name", choices=QUERIES, metavar="name")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--out", help="a new folder for the whole result, as Parquet"
    )

    add_command("bootstrap", _bootstrap)
    add_command("sql", _sql, "statement").add_argument("--rows", type=int, default=20)

    countries_parser = add_command("countries", _countries, "source")
    countries_parser.add_argument("--through", choices=countries.STAGES, default="gold")
    add_command("currencies", _currencies, "source")

    symbol_list_parser = add_command("symbol-list", _symbol_list)
    symbol_list_parser.add_argument("feed", choices=extracts.FEEDS)
    symbol_list_parser.add_argument("csv_file")
    fetch_parser = add_command("fetch", _fetch, "url_template")
    fetch_parser.add_argument("--tasks", type=int, default=FetchPolicy.tasks)
    fetch_parser.add_argument(
        "--pause",
        type=float,
        default=FetchPolicy.pause_per_request,
        help="seconds per request",
    )
    profiles_parser = add_command("profiles", _profiles)
    profiles_parser.add_argument("feed", choices=extracts.FEEDS)
    profiles_parser.add_argument("--lists", help="default: what symbol-list has landed")
    profiles_parser.add_argument("--responses", help="default: what fetch has logged")
    add_command("companies", _companies)
    add_command("publish-profiles", _publish_profiles)
    add_command("backfill", _backfill, "responses")

    landing_parser = add_command("load-landing", _load_landing, "landing_path")
    landing_parser.add_argument("layer", choices=LAYERS)
    landing_parser.add_argument("table")
    landing_parser.add_argument("--partition-by", nargs="+", required=True)
    landing_parser.add_argument("--files", nargs="+", help="default: all")

    compact_parser = add_command("compact", _compact, "table")
    compact_parser.add_argument(
        "--file-mib",
        type=int,
        default=TARGET_FILE_BYTES // 2**20,
        help="the target file size",
    )

    history_parser = add_command(
        "load-history", _load_history, "source_table", "target_table"
    )
    history_parser.add_argument("--keys", nargs="+", required=True)
    history_parser.add_argument("--surrogate-key")
    merge_parser = add_command("merge-customers", _merge_customers, "snapshot")
    merge_parser.add_argument(
        "--close-deleted",
        action="store_true",
        help="end the versions of vanished customers",
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "folders",
        nargs="+",
        help="one watched Parquet folder for each input of the job",
    )
    stream_parser.add_argument(
        "--every", help="keep running at an interval such as '5 minutes'"
    )
    return parser


def _list(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query)}")


def _query(step: Namespace) -> None:
    """Run a built-in query on a directory of datasets, and show or write the result."""
    result_df = QUERIES[step.name](build_session(), step.data_dir)
    if step.out is None:
        result_df.show()
    else:
        result_df.write.parquet(step.out)


def _bootstrap(step: Namespace) -> None:
    """Create the layer databases and the declared dimensions that don't exist yet."""
    bootstrap(build_session(), step.base, step.prefix)


def _sql(step: Namespace) -> None:
    """Run a SQL statement, replacing {bronze_db}, {silver_db} and {gold_db} with the layer database names."""
    _lake(step).sql(step.statement).show(step.rows, truncate=False)


def _countries(step: Namespace) -> None:
    """Load country CSV files through landing, bronze and silver to gold. Rerun with the same --run-time to resume."""
    countries.run_country_pipeline(
        _lake(step), step.source, step.run_time.isoformat(), step.through
    )


def _currencies(step: Namespace) -> None:
    """Load currency JSON files through landing and bronze into the currency dimension."""
    lake = _lake(step)
    currencies.ingest_currencies(lake, step.source)
    currencies.load_currency_dimension(lake, step.run_time)


def _symbol_list(step: Namespace) -> None:
    """Load a screener CSV into the landing zone as a feed's symbol list for the run date."""
    lake = _lake(step)
    listings.land_lists(
        lake,
        read_screener_csv(lake.spark, step.csv_file, step.feed, _get_run_date(step)),
    )


def _fetch(step: Namespace) -> None:
    """Fetch and log responses for the symbols listed on the run date. Use {symbol} as the URL placeholder."""
    lake = _lake(step)
    listings_df = (
        listings.landing_folder(lake)
        .read()
        .where(col("list_date") == _get_run_date(step))
    )
    policy = FetchPolicy(tasks=step.tasks, pause_per_request=step.pause)
    responses.fetch_into_log(
        lake,
        responses.build_requests(listings_df),
        UrlClient(step.url_template),
        policy,
    )


def _profiles(step: Namespace) -> None:
    """Write a feed's profiles for the run date to the landing zone and load them into bronze."""
    lake = _lake(step)
    lists_path = step.lists or listings.landing_folder(lake).path
    response_log = step.responses or responses.get_latest_attempts(
        responses.fetch_log_table(lake).read()
    )
    extracts.ingest_profiles(
        lake,
        extracts.FEEDS[step.feed],
        lists_path,
        response_log,
        days=[_get_run_date(step)],
    )


def _companies(step: Namespace) -> None:
    """Update the company dimension, lookup dimensions and directory from bronze profiles through the run date."""
    lake = _lake(step)
    profiles_df = extracts.read_bronze_profiles(lake)
    companies.extend_lookup_dimensions(lake, profiles_df)
    lookup_dfs = (
        companies.lookup_table(lake, name).read()
        for name in companies.LOOKUP_DIMENSIONS
    )
    lookups = Lookups(
        *lookup_dfs, countries.bronze_table(lake).read(), dim_currency(lake).read()
    )
    company_table = maintenance.apply_daily_profiles(
        lake, profiles_df, lookups, through=_get_run_date(step)
    )
    maintenance.publish_directory(lake, company_table.read(), lookups, profiles_df)


def _publish_profiles(step: Namespace) -> None:
    """Rebuild the silver profiles from all feeds, and overwrite the gold summary and facts for the run date."""
    lake = _lake(step)
    daily_profiles_df = extracts.read_bronze_profiles(lake, days=[_get_run_date(step)])
    profiles.promote_to_silver(lake, extracts.read_bronze_profiles(lake))
    profiles.publish_market_caps(
        lake, daily_profiles_df, dim_currency(lake).read(), days=[_get_run_date(step)]
    )
    companies.publish_daily_facts(
        lake, daily_profiles_df, dim_company(lake).read(), days=[_get_run_date(step)]
    )


def _backfill(step: Namespace) -> None:
    """Backfill the dates in a response log that no previous run has completed."""
    lake = _lake(step)
    responses.Backfill(
        lake, read_source(lake.spark, step.responses, "profile_responses")
    ).load()


def _load_landing(step: Namespace) -> None:
    """Load Parquet landing files into a table, overwriting the partitions present in the input."""
    load_landing_files(
        _lake(step),
        step.landing_path,
        step.layer,
        step.table,
        step.partition_by,
        step.files,
    )


def _compact(step: Namespace) -> None:
    """Merge the small files of a partitioned table named like bronze_db.profile_fetch_log."""
    compact(Table(_lake(step).spark, step.prefix + step.table), step.file_mib * 2**20)


def _load_history(step: Namespace) -> None:
    """Run an SCD Type 2 load between two tables (e.g. silver_db.dim_company) as of the run date."""
    table_names = (
        step.prefix + name for name in (step.source_table, step.target_table)
    )
    load_scd2_between_tables(
        _lake(step).spark,
        *table_names,
        step.keys,
        _get_run_date(step),
        step.surrogate_key,
    )


def _merge_customers(step: Namespace) -> None:
    """Merge a full customer snapshot into the customer dimension, creating the table on the first run."""
    lake = _lake(step)
    snapshot_df = read_source(lake.spark, step.snapshot, "customer_snapshot")
    customers.dimension_table(lake).create(DATASET_SCHEMAS["dim_customer"])
    customers.merge_extract(
        lake, snapshot_df, step.run_time if step.close_deleted else None
    )


def _stream(step: Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    lake, (job, datasets) = _lake(step), STREAMS[step.job]
    if len(step.folders) != len(datasets):
        raise SystemExit(
            f"{step.job} needs one folder for each of: {', '.join(datasets)}"
        )
    inputs = [
        lake.spark.readStream.schema(DATASET_SCHEMAS[name]).parquet(path)
        for name, path in zip(datasets, step.folders)
    ]
    trigger = (
        {"availableNow": True} if step.every is None else {"processingTime": step.every}
    )
    job(lake, *inputs).trigger(**trigger).start().awaitTermination()


def _lake(step: Namespace) -> Lakehouse:
    return Lakehouse(build_session(), step.base, step.prefix)


def _get_run_date(step: Namespace) -> date:
    return step.run_time.astimezone(ZoneInfo(INGEST_ZONE)).date()


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
