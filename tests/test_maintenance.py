"""Tests for file reloads and PII erasure, including failure recovery. All PII is synthetic."""

from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from sluiceway.cli import main
from sluiceway.plans.billing import sql
from sluiceway.plans.billing.jobs import refresh_billing, run_billing
from sluiceway.plans.billing.maintenance import erase_inactive, reload_files
from sluiceway.plans.billing.tables import BILLING_RAW, BILLING_TABLES, PII_CUSTOMER
from sluiceway.plans.landing.deliveries import delivery_inbox
from sluiceway.storage.files import Journal
from sluiceway.storage.raw_tables import RawTable
from sluiceway.streaming.flows import Increment
from tests import awkward_data
from tests.comparing import assert_tables_equal, rows, run_sql

OLD, CUTOFF, NEW = (datetime(2024, month, 1, tzinfo=UTC) for month in (1, 2, 3))
EXPECTED_RECEIPT = [
    (None, False, 2, 1, 1, False),
    ("active", False, 2, 0, 2, True),
    ("gone", True, 3, 2, 0, False),
]


def _make_landing_file(name, arrived_at, text):
    return {
        "file_path": f"land_billing/{name}",
        "arrived_at": arrived_at,
        "file_text": text,
    }


@pytest.fixture
def published(warehouse, tmp_path):
    """Return a warehouse built from history and landed files; `history` doubles as its inbox."""
    customers = [
        *[
            ("gone", "Erasable One", OLD),
            ("gone", None, OLD),
            (None, "Erasable Two", OLD),
        ],
        *[
            ("active", "Ada Vell", OLD),
            ("active", "Ada Vell", CUTOFF),
            (None, "Bex Tarn", NEW),
        ],
    ]
    common_fields = {"billing_period": "2024-01", "_source_file": "earlier"}
    history = [
        common_fields
        | {"account_id": account_id, "customer_name": name, "_ingest_ts": ingest_ts}
        for account_id, name, ingest_ts in customers
    ]
    landing_file = _make_landing_file(
        "1", OLD, "account_id,customer_name,_run_id\ngone,Erasable Three,forged"
    )
    data = {"billing_raw": history, "billing_files": [landing_file]}
    warehouse = replace(
        warehouse, history=awkward_data.append_part_file(tmp_path / "data", data)
    )
    run_billing(warehouse, delivery_inbox(warehouse.history))
    return warehouse


def _read_parquet_as_text(folder):
    return str(
        [
            pq.read_table(file).to_pylist()
            for file in Path(folder).rglob("part-*.parquet")
        ]
    )


def test_erasure_removes_all_warehouse_copies_and_preserves_other_data(published):
    other_tables = [table for table in BILLING_TABLES if table is not PII_CUSTOMER]
    rows_before = [rows(published.read(table)) for table in other_tables]
    assert rows(erase_inactive(published, CUTOFF, "1")) == EXPECTED_RECEIPT
    assert "Erasable" not in _read_parquet_as_text(published.root)
    assert "Erasable One" in _read_parquet_as_text(published.history)

    rerun_receipt_df = erase_inactive(published, CUTOFF, "2")
    assert rows(rerun_receipt_df.select("erased_rows").distinct()) == [(0,)]
    assert [rows(published.read(table)) for table in other_tables] == rows_before

    new_file = _make_landing_file("2", NEW, "account_id,billing_period\nactive,2024-01")
    inbox = awkward_data.append_part_file(
        Path(published.history), {"billing_files": [new_file]}
    )
    run_billing(published, delivery_inbox(inbox))
    assert "Erasable" not in _read_parquet_as_text(published.root)
    assert [published.read(table).count() for table in BILLING_TABLES] == [
        2,
        2,
        2,
        2,
        4,
        1,
    ]


@pytest.mark.parametrize(
    "commits", [False, True], ids=["before commit", "after commit"]
)
def test_interrupted_erasure_completes_on_retry(published, monkeypatch, commits):
    original_append = Journal.append

    def failing_append(journal, value):
        if commits:
            original_append(journal, value)
        raise OSError("cut off")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Journal, "append", failing_append)
        erase_inactive(published, CUTOFF, "1")
    assert rows(erase_inactive(published, CUTOFF, "1")) == EXPECTED_RECEIPT
    assert "Erasable" not in _read_parquet_as_text(published.root)


def test_reload_keeps_tables_consistent_with_corrected_rows(
    warehouse, awkward_dir, tmp_path
):
    warehouse, inbox = replace(warehouse, history=awkward_dir), delivery_inbox(
        awkward_dir
    )
    change_kinds_df = (
        reload_files(warehouse, inbox, "1").select("change_kind").distinct()
    )
    assert len(rows(change_kinds_df)) == 4

    corrected_df = RawTable(warehouse, BILLING_RAW).read()
    assert "read_type" in corrected_df.columns
    data_dir = awkward_data.write(
        tmp_path, {"billing_raw": corrected_df.toArrow().to_pylist()}
    )
    for table in BILLING_TABLES:
        expected = run_sql(getattr(sql, table.name.upper()), data_dir)
        assert_tables_equal(warehouse.read(table).drop("_rejected_at"), expected)

    files_before = [warehouse.read(table).inputFiles() for table in BILLING_TABLES]
    assert (
        reload_files(warehouse, inbox, "2")
        .where("change_kind <> 'unchanged'")
        .isEmpty()
    )
    assert [
        warehouse.read(table).inputFiles() for table in BILLING_TABLES
    ] == files_before


@pytest.mark.parametrize(
    "is_built", [False, True], ids=["no tables yet", "tables published"]
)
def test_reload_writes_each_table_once(warehouse, tmp_path, monkeypatch, is_built):
    def spy_append(increment, table, df):
        written_tables.append(table.name)
        original_append(increment, table, df)

    history = [
        {"account_id": account_id, "billing_period": month, "amount_billed": amount}
        | {"_source_file": f"land_billing/{name}", "_ingest_ts": OLD}
        for name in ("kept", "resent", "withdrawn")
        for account_id in (name, "shared", "", None)
        for month in ("2024-01", "", None)
        for amount in ("1", "1", None)
    ]
    text = "account_id,billing_period,amount_billed\nresent,2024-01,2\nnew,2024-02,\n,2024-01,3"
    files = [
        _make_landing_file("resent", NEW, text),
        _make_landing_file("withdrawn", NEW, ""),
    ]
    data_dir = awkward_data.write(
        tmp_path / "in", {"billing_raw": history, "billing_files": files}
    )
    warehouse = replace(warehouse, history=data_dir)
    written_tables = []
    original_append = Increment.append
    if is_built:
        refresh_billing(warehouse)
    monkeypatch.setattr(Increment, "append", spy_append)
    report_df = reload_files(warehouse, delivery_inbox(data_dir), "1")
    assert_tables_equal(report_df, run_sql(sql.BILLING_FILE_RELOAD_JOB, data_dir))
    assert sorted(written_tables) == sorted(table.name for table in BILLING_TABLES)


def test_cli_reload_compact_and_erase_with_landing_directory(warehouse, tmp_path):
    def run_and_read_pii(*args, **files):
        for name, record in files.items():
            (folder / name).write_text(f"account_id,customer_name\n{record}")
        main([*args, "--root", warehouse.root, "--catalog-name", warehouse.name])
        pii_df = warehouse.spark.table(f"{warehouse.database('silver')}.pii_customer")
        return rows(pii_df.select("account_id", "customer_name"))

    folder = tmp_path / "landing" / "land_billing"
    folder.mkdir(parents=True)
    landing_args = ("--landing", str(folder.parent))
    expected = [("2", "Ada Vell"), ("3", "Bex Tarn")]
    run_and_read_pii("billing", *landing_args, first="1,Ada Vell")
    assert (
        run_and_read_pii(
            "reload", *landing_args, first="2,Ada Vell", second="3,Bex Tarn"
        )
        == expected[:1]
    )
    assert (
        run_and_read_pii("billing", *landing_args)
        == run_and_read_pii("compact")
        == expected
    )
    assert warehouse.increments(PII_CUSTOMER) == [0]
    assert run_and_read_pii("erase", "--cutoff", "9000-01-01") == [
        ("2", None),
        ("3", None),
    ]
