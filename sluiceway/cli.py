"""Command-line interface with one subcommand per job and one for running individual queries."""

import argparse
import logging
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from sluiceway.plans.billing.jobs import monitor_quality, run_billing
from sluiceway.plans.billing.maintenance import erase_inactive, reload_files
from sluiceway.plans.billing.tables import BILLING_QUALITY_DAILY, BILLING_TABLES
from sluiceway.plans.company.dictionary import attach
from sluiceway.plans.company.environments import compare_environments
from sluiceway.plans.company.rebuild import compact_all, build_inventory, rebuild_all
from sluiceway.plans.finance.jobs import refresh_current, run_finance
from sluiceway.plans.finance.tables import CURRENT_TABLES, FINANCE_TABLES
from sluiceway.plans.governance.access import audit_access
from sluiceway.plans.governance.views import assign_members, set_up_governance
from sluiceway.plans.index import QUERIES
from sluiceway.plans.landing import deliveries
from sluiceway.plans.landing.receipts import run_receipt
from sluiceway.session import session_builder
from sluiceway.sources.inboxes import FolderInbox, Inbox
from sluiceway.storage.warehouse import ENVIRONMENTS, Warehouse
from sluiceway.streaming.landing import land


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("sluiceway").setLevel(logging.INFO)
    args.run(session_builder(f"sluiceway {args.command}").getOrCreate(), args)


def _run_billing(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new billing files and refresh all billing tables."""
    warehouse = _warehouse(spark, args)
    run_billing(warehouse, _create_inbox(args))
    build_inventory(warehouse, BILLING_TABLES).show(truncate=False)


def _run_finance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new ERP pages and contractor files and refresh all finance tables."""
    warehouse = _warehouse(spark, args)
    run_finance(warehouse, _create_inbox(args))
    build_inventory(warehouse, FINANCE_TABLES).show(truncate=False)


def _run_land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files from all folders, even those without a feed, and skip downstream jobs."""
    warehouse = _warehouse(spark, args)
    if args.landing:
        inbox = _create_inbox(args)
        feeds = deliveries.folder_feeds(spark, args.landing)
    else:
        contractor_feeds = deliveries.delivery_feeds(
            spark, args.deliveries, deliveries.CONTRACTOR_FILES
        )
        feeds_by_table = deliveries.FEEDS_BY_DELIVERY | {
            deliveries.CONTRACTOR_FILES: contractor_feeds
        }
        inbox = deliveries.delivery_inbox(args.deliveries, feeds_by_table)
        feeds = [
            feed for table_feeds in feeds_by_table.values() for feed in table_feeds
        ]
    run_receipt(warehouse, feeds, land(warehouse, inbox, feeds)).show(truncate=False)


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the daily counts of billing data quality violations."""
    warehouse = _warehouse(spark, args)
    monitor_quality(warehouse, args.from_scratch)
    build_inventory(warehouse, [BILLING_QUALITY_DAILY]).show(truncate=False)


def _run_current(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the tables that hold the current version of each invoice and work order."""
    warehouse = _warehouse(spark, args)
    refresh_current(warehouse, from_scratch=args.from_scratch)
    build_inventory(warehouse, CURRENT_TABLES).show(truncate=False)


def _run_rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild all validated, quarantine and summary tables from the raw tables."""
    rebuild_all(_warehouse(spark, args)).show(truncate=False)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the upserted tables, removing superseded row versions."""
    compact_all(_warehouse(spark, args))


def _run_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the rows of billing files redelivered under an already ingested file name."""
    changes = reload_files(_warehouse(spark, args), _create_inbox(args), args.run_id)
    changes.groupBy("change_kind").count().show()


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase the personal data of accounts with no records ingested since the cutoff."""
    cutoff = args.cutoff.replace(tzinfo=args.cutoff.tzinfo or UTC)
    erasure_report = erase_inactive(_warehouse(spark, args), cutoff, args.run_id)
    erasure_report.selectExpr(
        "count_if(is_expired) AS accounts", "sum(erased_rows) AS rows"
    ).show()


def _run_diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare this environment's published tables with those of the other environment."""
    (other_env,) = set(ENVIRONMENTS) - {args.environment}
    baseline = Warehouse(spark, args.root, other_env, name=args.catalog_name)
    compare_environments(baseline, _warehouse(spark, args)).show(truncate=False)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement that references warehouse tables by name."""
    attach(_warehouse(spark, args))
    spark.sql(args.statement).show(truncate=False)


def _run_governance(spark: SparkSession, args: argparse.Namespace) -> None:
    """Document the tables in the catalog and create the views for each access group."""
    warehouse = _warehouse(spark, args)
    if args.members:
        assign_members(warehouse, spark.read.csv(args.members, header=True))
    tables = set_up_governance(warehouse)
    print(*(f"{table.layer}.{table.name}" for table in tables), sep="\n")
    if args.audit:
        audit_access(warehouse, tables).show(len(tables), truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of datasets."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(
        spark, args.root, args.environment, args.history, args.catalog_name
    )
    return warehouse.remembering_history()


def _create_inbox(args: argparse.Namespace) -> Inbox:
    return (
        FolderInbox(args.landing)
        if args.landing
        else deliveries.delivery_inbox(args.deliveries)
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--root", required=True, help="folder that holds all environments"
    )
    warehouse_parser.add_argument("--environment", choices=ENVIRONMENTS, default="dev")
    warehouse_parser.add_argument(
        "--history", help="folder of raw tables that were landed earlier"
    )
    warehouse_parser.add_argument(
        "--catalog-name", default="sluiceway", help="prefix of database names"
    )

    inbox_parser = argparse.ArgumentParser(add_help=False)
    source_group = inbox_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder that holds the landing folders")
    source_group.add_argument(
        "--deliveries", help="folder of tables with one row per waiting file"
    )

    refresh_parser = argparse.ArgumentParser(add_help=False)
    refresh_parser.add_argument(
        "--from-scratch", action="store_true", help="apply all raw rows afresh"
    )

    governance_parser = argparse.ArgumentParser(add_help=False)
    governance_parser.add_argument(
        "--members", help="CSV file of user_name and group_name"
    )
    governance_parser.add_argument(
        "--audit", action="store_true", help="show what the shared views give you"
    )

    run_id_parser = argparse.ArgumentParser(add_help=False)
    run_id_parser.add_argument(
        "--run-id", default=uuid.uuid4().hex, help="repeat it after a stop"
    )

    cutoff_parser = argparse.ArgumentParser(add_help=False)
    cutoff_parser.add_argument(
        "--cutoff", required=True, type=datetime.fromisoformat, help="ISO time"
    )

    sql_parser = argparse.ArgumentParser(add_help=False)
    sql_parser.add_argument(
        "statement", help="such as: FROM sluiceway_dev_gold.fct_spend"
    )

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query_parser.add_argument(
        "--data",
        required=True,
        help="folder of <dataset>.parquet inputs, or <root>/<environment>",
    )
    query_parser.add_argument(
        "--output", help="new Parquet folder for all rows; else the first are shown"
    )

    parser = argparse.ArgumentParser(prog="sluiceway")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="Name and describe every query.")
    for name, handler, parents in (
        ("billing", _run_billing, [warehouse_parser, inbox_parser]),
        ("finance", _run_finance, [warehouse_parser, inbox_parser]),
        ("land", _run_land, [warehouse_parser, inbox_parser]),
        ("monitor", _run_monitor, [warehouse_parser, refresh_parser]),
        ("current", _run_current, [warehouse_parser, refresh_parser]),
        ("rebuild", _run_rebuild, [warehouse_parser]),
        ("compact", _run_compact, [warehouse_parser]),
        ("reload", _run_reload, [warehouse_parser, inbox_parser, run_id_parser]),
        ("erase", _run_erase, [warehouse_parser, cutoff_parser, run_id_parser]),
        ("diff", _run_diff, [warehouse_parser]),
        ("sql", _run_sql, [warehouse_parser, sql_parser]),
        ("governance", _run_governance, [warehouse_parser, governance_parser]),
        ("query", _run_query, [query_parser]),
    ):
        subparsers.add_parser(name, help=handler.__doc__, parents=parents).set_defaults(
            run=handler
        )
    return parser
