"""Contractor work order feed configuration. Onboarding a contractor takes a single entry."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column

from sluiceway.functions.numbers import first_number, parse_number
from sluiceway.sources.feeds import CsvFeed
from sluiceway.storage.warehouse import BRONZE, PROVENANCE_COLUMNS, Table, text_columns


class ColumnMapping(NamedTuple):
    """The source column in a contractor's raw table for each work order field."""

    work_order_id: str
    zone: str
    description: str
    raw_date: str
    raw_cost: str


@dataclass(frozen=True, eq=False)
class Contractor:
    """A contractor's landing folder, column mapping, date format and cost parser.

    `renames` maps lowercased header names to raw column names where the two differ.
    """

    id: str
    folder: str
    columns: ColumnMapping
    date_format: str
    read_cost: Callable[[Column], Column] = parse_number
    renames: Mapping[str, str] = field(default_factory=dict)

    @property
    def raw_table(self) -> Table:
        return Table(
            f"contractor_{self.id.lower()}_raw",
            BRONZE,
            f"Work orders as contractor {self.id} delivered them, under its own column names.",
            text_columns(*self.columns, "contractor_id") | PROVENANCE_COLUMNS,
        )

    @property
    def feed(self) -> CsvFeed:
        """The CSV feed. It adds `contractor_id`, as only the folder identifies the contractor."""
        return CsvFeed(
            self.folder, self.raw_table, self.renames, {"contractor_id": self.id}
        )


CONTRACTORS = (
    Contractor(
        "A",
        "land_contractor_a",
        ColumnMapping(
            "work_order_id",
            "site_location",
            "work_description",
            "date_completed",
            "cost_sgd",
        ),
        "yyyy-MM-dd",
    ),
    Contractor(
        "B",
        "land_contractor_b",
        ColumnMapping("wo_number", "location", "desc_text", "completiondate", "amount"),
        "dd/MM/yyyy",
        renames={"desc": "desc_text"},
    ),
    Contractor(
        "C",
        "land_contractor_c",
        ColumnMapping("id", "loc_id", "notes", "completed_on", "charge"),
        "yyyy/MM/dd",
        read_cost=first_number,
    ),
)

# Trial contractors: landed and validated on demand, but not yet included in the published spend.
NEW_CONTRACTORS = (
    Contractor(
        "D",
        "land_contractor_d",
        ColumnMapping("ref_no", "area", "job_summary", "finished", "total_charge"),
        "MM-dd-yyyy",
        read_cost=first_number,
    ),
)

ALL_CONTRACTORS = CONTRACTORS + NEW_CONTRACTORS
