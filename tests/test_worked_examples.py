"""Table tests on a small dataset with hand-computed results. All personal data is synthetic."""

from datetime import UTC, date, datetime

import pytest

from sluiceway.plans.company.rebuild import rebuild_all
from sluiceway.plans.finance import tables as finance
from sluiceway.plans.index import QUERIES
from sluiceway.storage.warehouse import Warehouse
from tests import awkward_data
from tests.comparing import sorted_tuples

FEB = datetime(2024, 2, 2, tzinfo=UTC)
JUNE = datetime(2024, 6, 2, tzinfo=UTC)


def _make_bill(
    account,
    period,
    amount,
    status,
    reading,
    unit,
    ingest_ts,
    zone="East",
    name="Ada Vell",
):
    details = (
        account,
        f"M-{ingest_ts.month}",
        zone,
        name,
        "1 Mill Road",
        "0000 1234",
        period,
    )
    values = (
        *details,
        amount,
        status,
        reading,
        unit,
        None,
        ingest_ts,
        f"b{ingest_ts.month}",
    )
    return dict(zip(awkward_data.SCHEMAS["billing_raw"].names, values, strict=True))


def _make_invoice(invoice_id, currency, *costs, zone="East", vendor="Acme"):
    lines = [
        {"line_no": 1, "description": "pipe", "qty": 2, "unit_cost": cost}
        for cost in costs
    ]
    defaults = {"cost_center": "C", "invoice_date": "2024-01-31", "project_code": "P"}
    fields = {
        "invoice_id": invoice_id,
        "currency": currency,
        "site_zone": zone,
        "line_items": lines,
    }
    return defaults | fields | {"vendor": vendor and {"id": "V", "name": vendor}}


def _make_reports(contractor, *reports):
    name = f"contractor_{contractor.lower()}_raw"
    rows = (
        (order_id, zone, "dig", day, cost, contractor, ts, contractor)
        for order_id, zone, day, cost, ts in reports
    )
    return {
        name: [
            dict(zip(awkward_data.SCHEMAS[name].names, row, strict=True))
            for row in rows
        ]
    }


RAW_ROWS = {
    "billing_raw": [
        _make_bill("1", "2024-01", "10", "paid", "5", "m3", FEB),
        _make_bill("1", "2024-01", "12", "Pend", "6000", "L", JUNE, name=None),
        _make_bill("1", "2024-04", "N/A", "Paid ", "-3", "l", FEB),
        *[_make_bill("", "2024-01", " 8 ", None, "NaN", None, FEB)] * 2,
        _make_bill("1", None, "1", "PAID", "1", "m3", FEB, zone="West"),
        _make_bill(None, None, "1", "PAID", "1", "m3", FEB),
    ],
    "erp_invoice_raw": [
        {
            "_source_file": "p1",
            "_ingest_ts": FEB,
            "data": [_make_invoice("I", "", 1.0, None), None],
        },
        {
            "_source_file": "p2",
            "_ingest_ts": JUNE,
            "data": [
                _make_invoice("I", "SGD", 1.0, 9.0, vendor="ACME"),
                _make_invoice("", "usd", zone="North", vendor=None),
                _make_invoice(None, "SGD", 50.0, vendor="Unseen"),
            ],
        },
    ],
    **_make_reports(
        "A", ("W", "East", "2024-01-05", "380.", FEB), (None, "East", "soon", "1", FEB)
    ),
    **_make_reports(
        "B", ("X", "West", "05/01/2024", "-2", FEB), ("Y", "West", "5/1/2024", "?", FEB)
    ),
    **_make_reports(
        "C",
        ("W", "East", "2024/06/01", "$1,234.50", JUNE),
        ("Z", None, "2024/01/05", "n/a", FEB),
    ),
}

EXPECTED_ROWS = {
    "dim_customer_account": [("1", "M-6", "East"), ("", "M-2", "East")],
    "pii_customer": [
        ("1", None, "1 Mill Road", "0000 1234", JUNE),
        ("", "Ada Vell", "1 Mill Road", "0000 1234", FEB),
    ],
    "reject_customer_raw": [("M-2", "East", None, "missing_account_id", "b2", FEB)],
    "billing_transaction": [
        ("1", "2024-01", "East", "12", "PENDING", 6.0, False),
        ("1", "2024-04", "East", "N/A", "OVERDUE", -3.0, True),
        ("", "2024-01", "East", " 8 ", "OVERDUE", None, None),
    ],
    "reject_billing_transaction": [
        ("1", "2024-01", "East", "10", "duplicate_account_period", "b2", FEB),
        ("", "2024-01", "East", " 8 ", "duplicate_account_period", "b2", FEB),
        ("1", None, "West", "1", "missing_billing_period", "b2", FEB),
    ],
    "fct_consumption_billing": [
        ("East", "2024-01", 6.0, 20.0, 1, 2, 0),
        ("East", "2024-04", -3.0, None, 1, 1, 1),
    ],
    "invoice_header": [
        ("I", "C", "V", "Acme", "East", "2024-01-31", "P", "SGD", True),
        ("I", "C", "V", "ACME", "East", "2024-01-31", "P", "SGD", False),
        ("", "C", None, None, "North", "2024-01-31", "P", "usd", False),
    ],
    "reject_invoice": [
        (*[None] * 6, "missing_invoice_id", "p1", FEB),
        (
            "C",
            "V",
            "Unseen",
            "East",
            "2024-01-31",
            "P",
            "missing_invoice_id",
            "p2",
            JUNE,
        ),
    ],
    "invoice_line_item": [
        *[("I", 1, "pipe", 2, 1.0, 2.0)] * 2,
        ("I", 1, "pipe", 2, None, None),
        ("I", 1, "pipe", 2, 9.0, 18.0),
    ],
    "dim_vendor": [("V", "Acme"), ("V", "ACME"), (None, None)],
    "contractor_workorder": [
        ("W", "East", "dig", date(2024, 1, 5), 380.0, "A", "A", FEB),
        ("X", "West", "dig", date(2024, 1, 5), -2.0, "B", "B", FEB),
        ("W", "East", "dig", date(2024, 6, 1), 1.0, "C", "C", JUNE),
    ],
    "reject_contractor_workorder": [
        ("East", "dig", "A", "missing_work_order_id", "A", FEB),
        ("West", "dig", "B", "unparseable_completion_date", "B", FEB),
        (None, "dig", "C", "unparseable_cost", "C", FEB),
    ],
    # The join fans out: each duplicate header matches both versions' line items, 2 * (2 + 2 + 18).
    "fct_spend": [
        ("East", "P", 44.0, "A", 380.0, 1),
        ("East", "P", 44.0, "C", 1.0, 1),
        ("West", None, None, "B", -2.0, 1),
    ],
}


def _collect_sorted_values(df):
    return sorted_tuples(
        row.values() for row in df.drop("_rejected_at").toArrow().to_pylist()
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return awkward_data.write(tmp_path_factory.mktemp("worked"), RAW_ROWS)


@pytest.fixture(scope="module")
def rebuilt(spark, data_dir):
    warehouse = Warehouse.scratch(spark, history=data_dir)
    rebuild_all(warehouse)
    return warehouse


@pytest.mark.parametrize(
    ("name", "quarantine", "expected"),
    [
        (
            "stream_invoice_upsert",
            finance.REJECT_INVOICE,
            EXPECTED_ROWS["reject_invoice"],
        ),
        (
            "stream_workorder_upsert",
            finance.REJECT_CONTRACTOR_WORKORDER,
            EXPECTED_ROWS["reject_contractor_workorder"],
        ),
        (
            "spend_deduplicated",
            finance.REJECT_INVOICE_VERSION,
            [
                (
                    *EXPECTED_ROWS["invoice_header"][0],
                    2.0,
                    1,
                    "duplicate_invoice_id",
                    "p1",
                    FEB,
                )
            ],
        ),
    ],
    ids=["invoices", "work orders", "versions"],
)
def test_query_quarantines_rejected_rows(
    spark, data_dir, warehouse, monkeypatch, name, quarantine, expected
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _spark: warehouse)
    QUERIES[name](spark, data_dir)
    assert _collect_sorted_values(warehouse.read(quarantine)) == sorted_tuples(expected)
