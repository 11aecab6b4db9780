"""Command-line interface with one subcommand per job. Failed jobs exit with a non-zero status."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.baskets import recommend, shops
from starloom.baskets.itemsets import basket_lines
from starloom.baskets.rules import DEFAULT_THRESHOLDS, MEASURES, RULE_KEY, Thresholds
from starloom.baskets.store import active_rules, refresh_rules, compute_store_statistics
from starloom.catalog import get_all_queries
from starloom.currency import conversion, rates
from starloom.errors import JobError, NotReadyError
from starloom.functions.money import CRC, PRICE_TYPE, USD
from starloom.functions.text import id_list
from starloom.functions.vocabulary import STORES
from starloom.graph import export, upserts
from starloom.operators.frames import single_row_frame
from starloom.plans import ledger, migration, parity, promotion, rebuild, refresh, reset
from starloom.quality import checks, profiles, verification
from starloom.session import build_session, scratch_scope
from starloom.sources.demo import write_demo_store
from starloom.sources.graph import Graph
from starloom.sources.landing import BRIEF_DOCUMENTS_TABLE, Landing
from starloom.sources.staging import Staging, extract_stores, has_data
from starloom.star import code_map
from starloom.star.facts import validate_star_schema
from starloom.star.products import get_product_names
from starloom.storage.schemas import TABLES
from starloom.storage.warehouse import Warehouse
from starloom.streaming import baskets as basket_streams
from starloom.streaming import dimensions as dimension_streams
from starloom.streaming import sales as sales_streams
from starloom.streaming.runner import StreamJob
from starloom.targets import planning

log = logging.getLogger("starloom")

Option = tuple[tuple[str, ...], dict]
COMMANDS: dict[str, tuple[Callable[["Call"], object], tuple[Option, ...]]] = {}


class Call:
    """Context for one command: parsed arguments and the lazily opened landing zone and warehouse."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @cached_property
    def landing(self) -> Landing:
        """The landing zone at the --input path."""
        return Landing(self.spark, self.required("input"))

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse at the --warehouse path."""
        return Warehouse(self.spark, self.required("warehouse"))

    def required(self, name: str) -> str:
        """Return the value of a required option, raising ValueError if it is missing."""
        if not getattr(self.args, name):
            raise ValueError(f"{self.args.command} needs --{name}")
        return getattr(self.args, name)

    def sales(self) -> DataFrame:
        """Return the star schema's sales facts, or the legacy warehouse's with --history."""
        if self.args.history:
            return self.landing.table("fact_history")
        return planning.read_warehouse_sales(self.warehouse)

    def products(self) -> DataFrame:
        """Return product ids and names from the same source as `sales`."""
        if self.args.history:
            return self.landing.products()
        return get_product_names(self.warehouse)


def option(*flags: str, **kwargs: object) -> Option:
    """Bundle positional and keyword arguments for `add_argument`."""
    return flags, kwargs


def flag_option(flag: str, description: str) -> Option:
    """Define a boolean flag."""
    return option(flag, action="store_true", help=description)


def command(name: str, *options: Option) -> Callable:
    """Register a function as a command; its docstring is the help text."""

    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        COMMANDS[name] = handler, options
        return handler

    return register


HISTORY_OPTION = flag_option(
    "--history", "use the landed sales history instead of the star's facts"
)
PERIOD_OPTION = option(
    "--period",
    nargs=2,
    type=date.fromisoformat,
    metavar="DATE",
    help="first and last day of the calendar; other sales are rejected (default: all sales)",
)


@command("init")
def _init(call: Call) -> None:
    """Create the warehouse tables."""
    reset.create_tables(call.warehouse)


@command(
    "seed",
    option("--customers", type=int, default=1000),
    option("--products", type=int, default=200),
    option("--orders", type=int, default=8000),
)
def _seed(call: Call) -> None:
    """Write synthetic store data to a new input folder for trying out the jobs."""
    args = call.args
    write_demo_store(
        call.spark, call.required("input"), args.customers, args.products, args.orders
    )


@command("reset", flag_option("--full", "empty the exchange rates too"))
def _reset(call: Call) -> None:
    """Truncate the warehouse tables, keeping the exchange rates by default."""
    (reset.full_reset if call.args.full else reset.reset)(call.warehouse)


@command(
    "refresh",
    option(
        "--stages",
        nargs="+",
        choices=refresh.STAGES,
        default=refresh.STAGES,
        metavar="STAGE",
    ),
    option(
        "--run-id",
        help="the run to resume (default: one that stopped, or else a new one)",
    ),
    PERIOD_OPTION,
)
def _refresh(call: Call) -> object:
    """Extract all stores, rebuild the star schema, mine rules and set targets."""
    args = call.args
    return refresh.refresh(
        call.warehouse, call.landing, args.run_id, args.stages, args.period
    )


@command("extract", option("stores", nargs="+", choices=STORES))
def _extract(call: Call) -> None:
    """Overwrite the staging tables of one or more stores."""
    for store in call.args.stores:
        if not has_data(call.landing, store):
            raise NotReadyError(
                f"{store} has delivered nothing; its staging stays as it is"
            )
    extract_stores(call.warehouse, call.landing, *call.args.stores)


@command("rebuild", PERIOD_OPTION)
def _rebuild(call: Call) -> object:
    """Rebuild the star schema from staging."""
    return rebuild.rebuild_star(call.warehouse, period=call.args.period)


@command("verify")
def _verify(call: Call) -> DataFrame:
    """Validate the star schema's keys and show its loads, rate coverage and daily totals."""
    validate_star_schema(call.warehouse)
    verification.count_facts_per_load(call.warehouse).orderBy(F.desc("loaded_at")).show(
        call.args.rows
    )
    return verification.load_report(call.warehouse).orderBy(F.desc("period"))


@command("dearest", option("--top", type=int, default=verification.EXAMPLES))
def _dearest(call: Call) -> DataFrame:
    """Show each store's highest-priced CRC sales in the warehouse, converted back to CRC."""
    top_sales = verification.top_conversions_by_price(call.warehouse, call.args.top)
    return top_sales.orderBy("rank_no", "source_system")


@command(
    "compare",
    option("other", help="folder for the star with the outgoing system's quirks"),
    PERIOD_OPTION,
)
def _compare(call: Call) -> DataFrame:
    """Build a star schema from staging with the legacy logic and compare it with the current one."""
    legacy_warehouse = Warehouse(call.spark, call.args.other)
    rates.upsert_manual_rates(legacy_warehouse, call.warehouse.read("staging_rates"))
    legacy_valuation = parity.OutgoingValuation()
    rebuild.rebuild_star(
        legacy_warehouse, Staging(call.warehouse), legacy_valuation, call.args.period
    )
    return parity.compare_stars(call.warehouse, legacy_warehouse).orderBy(
        "source_system", "sale_month"
    )


@command("promote", option("--sales-before", type=date.fromisoformat))
def _promote(call: Call) -> None:
    """Merge staging into the existing star schema."""
    promotion.promote(call.warehouse, sales_before=call.args.sales_before)


@command("migrate")
def _migrate(call: Call) -> object:
    """Overwrite the star schema with the legacy warehouse's sales."""
    return migration.migrate_history(call.warehouse, call.landing)


@command(
    "load-range",
    option("start", type=date.fromisoformat),
    option("end", type=date.fromisoformat),
    flag_option("--strict", "fail if any detail cannot be loaded"),
    option("--ledger-file", help="text file of further dates that are done"),
)
def _load_range(call: Call) -> object:
    """Load the REST store's orders for dates not yet recorded in the ledger."""
    args = call.args
    days_loaded = ledger.load_date_range(
        call.warehouse,
        call.landing,
        args.start,
        args.end,
        None,
        args.strict,
        args.ledger_file,
    )
    return {"days_loaded": days_loaded}


@command("load-rates")
def _load_rates(call: Call) -> object:
    """Load and promote the manual exchange rates and the rate feed's history."""
    with call.warehouse.transaction() as tx:
        rates.upsert_manual_rates(tx, call.landing.table("exchange_rates"))
        return {"skipped": rates.load_history(tx, call.landing.table("rate_responses"))}


@command(
    "rates",
    option("--between", nargs=2, type=date.fromisoformat, metavar="DATE"),
    option("--currency", default=CRC),
)
def _rates(call: Call) -> DataFrame:
    """Show a currency's latest USD exchange rate, or its rates between two dates."""
    exchange_rates = call.warehouse.read("dim_exchange_rate")
    if call.args.between:
        return rates.get_rates_between(
            exchange_rates, *call.args.between, call.args.currency
        )
    return rates.get_latest_rate(exchange_rates, call.args.currency)


@command(
    "convert",
    option("amount", type=Decimal),
    option("--currency", default=CRC),
    option("--to", default=USD, help="the currency to convert into"),
    option(
        "--on", type=date.fromisoformat, help="the day of the rate (default: today)"
    ),
)
def _convert(call: Call) -> DataFrame:
    """Convert an amount to another currency using the rates as of a given date."""
    args = call.args
    amount_df = single_row_frame(call.spark).select(
        F.lit(args.amount).cast(PRICE_TYPE).alias("amount"),
        F.lit(args.currency).alias("currency"),
        F.lit(args.on or date.today()).alias("order_date"),
    )
    exchange_rates = call.warehouse.read("dim_exchange_rate")
    converted = conversion.convert_to_currency(
        amount_df, exchange_rates, F.lit(args.to)
    )
    return converted.select(
        "source_rate", "target_rate", F.col("converted_amount").alias(args.to)
    )


@command("convert-orders", flag_option("--strict", "fail if any order is rejected"))
def _convert_orders(call: Call) -> object:
    """Convert order totals to USD, quarantining orders that fail validation."""
    orders = call.landing.orders("order_date", "currency", "total_amount")
    exchange_rates = call.warehouse.read("dim_exchange_rate")
    conversion.convert_orders(call.warehouse, orders, exchange_rates, call.args.strict)
    return call.warehouse.row_counts("converted_orders", "unconverted_orders")


@command("load-mapping", option("path", help="JSON array file, or a folder of them"))
def _load_mapping(call: Call) -> object:
    """Replace the MySQL rows of the product code map."""
    with call.warehouse.transaction() as tx:
        code_map.seed_code_map(tx, tx.read("staging_products"))
        return code_map.load_mapping_file(tx, call.args.path)


@command(
    "mine-rules",
    HISTORY_OPTION,
    option("--support", type=float, default=DEFAULT_THRESHOLDS.support),
    option("--confidence", type=float, default=DEFAULT_THRESHOLDS.confidence),
    option("--lift", type=float, default=DEFAULT_THRESHOLDS.lift),
)
def _mine_rules(call: Call) -> object:
    """Mine association rules and publish them as the active version."""
    thresholds = Thresholds(call.args.support, call.args.confidence, call.args.lift)
    return refresh_rules(
        call.warehouse, basket_lines(call.sales()), call.products(), thresholds
    )


@command("rule-stats")
def _rule_stats(call: Call) -> DataFrame:
    """Show total and active rule counts, and the active rules' support, confidence and lift."""
    return compute_store_statistics(call.warehouse)


@command(
    "recommend",
    HISTORY_OPTION,
    option("--product", type=int),
    option("--cart", help="comma-separated product ids"),
    flag_option("--contained", "only rules whose whole antecedent is in the cart"),
    option(
        "--order-by",
        default=recommend.DEFAULT_RANKING,
        help="Lift, Confidence or Support",
    ),
    option("--top", type=int, default=recommend.DEFAULT_NUM_RECOMMENDATIONS),
)
def _recommend(call: Call) -> DataFrame:
    """Show the top active rules for a product, for a cart, or overall."""
    args = call.args
    rules = active_rules(call.warehouse)
    if args.product is not None:
        top_rules = recommend.recommend_for_product(
            rules, call.products(), args.product, args.top
        )
    elif args.cart is not None:
        cart = single_row_frame(call.spark).select(
            "id", id_list(F.lit(args.cart)), F.lit(args.top)
        )
        recommend_fn = (
            recommend.for_carts_containing if args.contained else recommend.for_carts
        )
        top_rules = recommend_fn(cart.toDF("request_id", "cart", "top_n"), rules)
    else:
        top_rules = recommend.get_top_rules(rules, args.order_by, args.top)
    return top_rules.select(
        "rank_no", *RULE_KEY, "consequent_names", *MEASURES
    ).orderBy("rank_no")


@command("export-recommendations")
def _export_recommendations(call: Call) -> object:
    """Write each document-store product's recommendations as JSON."""
    rules = active_rules(call.warehouse)
    return {
        "folder": shops.export_recommendations(
            call.warehouse, call.landing.products(), rules
        )
    }


@command("rotate-skus")
def _rotate_skus(call: Call) -> None:
    """Reassign shop SKUs round-robin from the ids of products that have rules."""
    shops.rotate_skus(
        call.warehouse, call.landing.products(), active_rules(call.warehouse)
    )


@command(
    "fixed-targets",
    HISTORY_OPTION,
    option("--base-year", type=int, default=planning.BASE_YEAR),
)
def _fixed_targets(call: Call) -> object:
    """Overwrite the sales targets with fixed percentages of a base year's sales."""
    return planning.set_fixed_targets(call.warehouse, call.sales(), call.args.base_year)


@command(
    "scenario-targets",
    HISTORY_OPTION,
    option("--scenario", choices=planning.SCENARIOS, default=planning.DEFAULT_SCENARIO),
    option(
        "--growth",
        type=Decimal,
        default=planning.DEFAULT_GROWTH,
        help="percent a month",
    ),
    option("--seed", type=int, default=0),
    flag_option("--clear-first", "remove the stored targets first"),
)
def _scenario_targets(call: Call) -> object:
    """Generate sales targets for a growth scenario."""
    args = call.args
    return planning.write_scenario_targets(
        call.warehouse,
        call.sales(),
        args.scenario,
        args.growth,
        args.seed,
        args.clear_first,
    )


@command("apply-requests", option("endpoint", choices=upserts.ENDPOINTS))
def _apply_requests(call: Call) -> object:
    """Apply an endpoint's requests to the stored graph, which is initialized from the landed graph."""
    landed_graph = Graph.from_landing(call.landing)
    requests = call.landing.table("api_requests")
    upserts.apply_requests(call.warehouse, landed_graph, requests, call.args.endpoint)
    return {"rejected": upserts.count_rejections(call.warehouse, call.args.endpoint)}


@command("export-graph")
def _export_graph(call: Call) -> object:
    """Overwrite the stored graph with one built from the sales history."""
    export.export_history(call.warehouse, call.landing)
    return call.warehouse.row_counts("graph_nodes", "graph_edges")


@command("check")
def _check(call: Call) -> object:
    """Check the landed tables' constraints and validate the order documents."""
    with call.warehouse.transaction() as tx:
        checks.check_constraints(tx, call.landing)
        checks.validate_documents(tx, call.landing.documents())
        return tx.row_counts(
            "constraint_violations", "valid_documents", "invalid_documents"
        )


@command("preview", option("table", choices=profiles.PREVIEW_TABLES))
def _preview(call: Call) -> DataFrame:
    """Show each store's latest landed rows."""
    latest_rows = profiles.preview(call.landing, call.args.table, call.args.rows)
    return latest_rows.orderBy("rank_no", "source_system")


STREAMS: dict[str, Callable[[Call, Callable[..., DataFrame]], StreamJob]] = {
    "rates": lambda call, read: dimension_streams.daily_rates(read("rate_responses")),
    "customers": lambda call, read: dimension_streams.customer_dimension(
        read("store_customers")
    ),
    "documents": lambda call, read: sales_streams.document_facts(
        read("doc_orders", declared=BRIEF_DOCUMENTS_TABLE),
        call.landing.customers(),
        call.landing.products(),
        call.landing.table("exchange_rates"),
    ),
    "orders": lambda call, read: sales_streams.order_assembly(
        read("store_orders"), read("store_order_details")
    ),
    "daily-sales": lambda call, read: sales_streams.daily_sales(
        read("fact_history"), call.landing.table("exchange_rates")
    ),
    "order-requests": lambda call, read: sales_streams.order_requests(
        read("api_requests")
    ),
    "rules": lambda call, read: basket_streams.rule_refresh(read("fact_history")),
    "carts": lambda call, read: basket_streams.cart_answers(
        read("api_requests"), active_rules(call.warehouse)
    ),
}


@command(
    "stream",
    option("name", choices=STREAMS),
    option("--every", help="keep running with this interval, such as '1 minute'"),
    option("--files-per-batch", type=int),
)
def _stream(call: Call) -> None:
    """Start or resume a stream; without --every, stop once all available files are processed."""
    args = call.args
    read_stream = partial(call.landing.stream, files_per_batch=args.files_per_batch)
    job = STREAMS[args.name](call, read_stream)
    if args.every:
        job.start(call.warehouse, args.every).awaitTermination()
    else:
        job.catch_up(call.warehouse)


@command(
    "query",
    option("name", nargs="?"),
    option("--output", help="new folder for Parquet"),
)
def _query(call: Call) -> object:
    """Run a built-in query on the input folder; without a name, list the available queries."""
    queries = get_all_queries()
    if call.args.name is None:
        return {name: query.__doc__ for name, query in queries.items()}
    if call.args.name not in queries:
        raise ValueError(f"there is no query {call.args.name!r}")
    result = queries[call.args.name](call.spark, call.required("input"))
    return result.write.parquet(call.args.output) if call.args.output else result


@command("show", option("table", nargs="?", choices=TABLES, metavar="table"))
def _show(call: Call) -> object:
    """Show a warehouse table; without a name, list all tables with their row counts and schemas."""
    if call.args.table:
        return call.warehouse.read(call.args.table)
    counts = call.warehouse.row_counts(*TABLES)
    return {
        name: {"rows": count, "columns": TABLES[name].schema.simpleString()}
        for name, count in counts.items()
    }


@command("compact", option("table", choices=TABLES, metavar="table"))
def _compact(call: Call) -> None:
    """Compact a table that repeated appends have fragmented across many folders."""
    with call.warehouse.transaction() as tx:
        tx.compact(call.args.table)


@command("obsolete")
def _obsolete(call: Call) -> object:
    """List folders no longer referenced by any table; delete them only when no job is running."""
    return call.warehouse.obsolete_folders()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--input", help="folder of landed tables")
    common_parser.add_argument("--warehouse", help="folder of the warehouse")
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit names it"
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        for flags, kwargs in options:
            subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command, print its result or report, and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    try:
        with scratch_scope(spark):
            result = COMMANDS[args.command][0](Call(spark, args))
            if isinstance(result, DataFrame):
                result.show(args.rows, truncate=60)
            elif result is not None:
                print(json.dumps(result, indent=2, default=str))
    except (JobError, ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0
