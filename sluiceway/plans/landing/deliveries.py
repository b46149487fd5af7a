"""Delivery tables and the feeds that ingest files from each of them."""

import re
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import substring_index

from sluiceway.plans.billing.tables import BILLING_FEED
from sluiceway.plans.finance.contractors import ALL_CONTRACTORS
from sluiceway.plans.finance.tables import ERP_FEED
from sluiceway.sources.datasets import dataset_path, read_deliveries
from sluiceway.sources.feeds import CsvFeed, Feed, JsonFeed
from sluiceway.sources.inboxes import TableInbox
from sluiceway.storage.files import Folder
from sluiceway.storage.warehouse import BRONZE, PROVENANCE_COLUMNS, Table, Warehouse

BILLING_FILES = "billing_files"
ERP_FILES = "erp_files"
CONTRACTOR_FILES = "contractor_files"
CSV_DELIVERIES = (BILLING_FILES, CONTRACTOR_FILES)

FEEDS_BY_DELIVERY = {
    BILLING_FILES: [BILLING_FEED],
    ERP_FILES: [ERP_FEED],
    CONTRACTOR_FILES: [contractor.feed for contractor in ALL_CONTRACTORS],
}
ALL_FEEDS = [feed for feeds in FEEDS_BY_DELIVERY.values() for feed in feeds]

_UNLISTED_PREFIX = "unlisted_"


def delivery_inbox(
    data_dir: str, feeds: Mapping[str, Sequence[Feed]] = FEEDS_BY_DELIVERY
) -> TableInbox:
    """Build an inbox over the delivery tables. Single-feed tables are not filtered by folder."""
    table_paths = {
        feed.table.name: dataset_path(data_dir, name)
        for name in feeds
        for feed in feeds[name]
    }
    return TableInbox(
        table_paths,
        [group[0].table.name for group in feeds.values() if len(group) == 1],
    )


def delivery_feeds(spark: SparkSession, data_dir: str, delivery: str) -> list[Feed]:
    """Return a delivery table's configured feeds, plus a fallback feed per unlisted folder."""
    files_df = read_deliveries(spark, data_dir, delivery)
    folders_df = files_df.select(substring_index("file_path", "/", 1))
    feeds = FEEDS_BY_DELIVERY[delivery]
    unlisted = {folder for (folder,) in folders_df.distinct().collect()} - {
        feed.folder for feed in feeds
    }
    return [*feeds, *(_unlisted_feed(folder, delivery) for folder in sorted(unlisted))]


def folder_feeds(spark: SparkSession, root: str) -> list[Feed]:
    """Return all configured feeds, plus a fallback CSV feed per unlisted folder under `root`."""
    unlisted = set(Folder(spark, root).folder_names()) - {
        feed.folder for feed in ALL_FEEDS
    }
    return [
        *ALL_FEEDS,
        *(_unlisted_feed(name) for name in sorted(unlisted) if name[0] not in "._"),
    ]


def raw_tables(warehouse: Warehouse) -> list[Table]:
    """Return the raw tables of all configured feeds, plus existing ones for unlisted folders."""
    names = sorted(
        name
        for name in (warehouse.home / BRONZE).names()
        if name.startswith(_UNLISTED_PREFIX)
    )
    return [*(feed.table for feed in ALL_FEEDS), *map(_unlisted_table, names)]


def _unlisted_feed(folder: str, delivery: str = "") -> Feed:
    """Build a fallback feed to ingest files from a source that is not configured yet."""
    slug = re.sub(r"[^a-z0-9]+", "_", folder.lower())[:40]
    path_hash = uuid.uuid5(uuid.NAMESPACE_URL, f"{delivery}/{folder}").hex[:8]
    table_name = f"{_UNLISTED_PREFIX}{slug}_{path_hash}_raw"
    if delivery == ERP_FILES:
        return JsonFeed(folder, _unlisted_table(table_name, ERP_FEED.table.columns))
    return CsvFeed(folder, _unlisted_table(table_name))


def _unlisted_table(
    name: str, columns: Mapping[str, str] = PROVENANCE_COLUMNS
) -> Table:
    return Table(
        name, BRONZE, "The files of a landing folder that no feed names.", columns
    )
