"""End-to-end tests that run jobs through their public entry points."""

import json
from dataclasses import replace

import pytest

from sluiceway.cli import main
from sluiceway.plans.billing import sql as billing_sql
from sluiceway.plans.billing.jobs import merge_personal_details
from sluiceway.plans.billing.tables import (
    BILLING_QUALITY_DAILY,
    BILLING_RAW,
    BILLING_TABLES,
    BILLING_TRANSACTION,
    PII_CUSTOMER,
)
from sluiceway.plans.finance import sql as finance_sql
from sluiceway.plans.finance.contractors import ALL_CONTRACTORS, CONTRACTORS
from sluiceway.plans.finance.jobs import run_contractors
from sluiceway.plans.finance.tables import (
    CONTRACTOR_WORKORDER,
    CURRENT_INVOICE_LINE,
    CURRENT_WORKORDER,
    ERP_INVOICE_RAW,
    FINANCE_TABLES,
)
from sluiceway.plans.index import QUERIES
from sluiceway.plans.landing.deliveries import ALL_FEEDS, delivery_inbox, raw_tables
from sluiceway.storage.raw_tables import RawTable
from tests import awkward_data
from tests.comparing import assert_tables_equal, rows, run_sql


@pytest.fixture
def run(warehouse):
    """Return a helper that runs a CLI command against the test warehouse."""
    return lambda *args: main(
        [*args, "--root", warehouse.root, "--catalog-name", warehouse.name]
    )


def _assert_tables_match(warehouse, tables, data_dir):
    for table in tables:
        sql_module = billing_sql if table in BILLING_TABLES else finance_sql
        expected = run_sql(getattr(sql_module, table.name.upper()), data_dir)
        assert_tables_equal(warehouse.read(table).drop("_rejected_at"), expected)


@pytest.mark.parametrize(
    ("job", "raw_tables", "tables"),
    [
        ("billing", [BILLING_RAW], BILLING_TABLES),
        (
            "finance",
            [ERP_INVOICE_RAW, *(c.raw_table for c in CONTRACTORS)],
            FINANCE_TABLES,
        ),
    ],
    ids=["billing", "finance"],
)
def test_incremental_runs_keep_tables_consistent_with_raw_data(
    run, warehouse, awkward, awkward_dir, tmp_path, job, raw_tables, tables
):
    first, second = awkward_data.split(awkward, 2)
    inbox = tmp_path / "deliveries"
    run(
        job,
        "--deliveries",
        awkward_data.append_part_file(inbox, first),
        "--history",
        awkward_dir,
    )
    run(job, "--deliveries", awkward_data.append_part_file(inbox, second))
    run(job, "--deliveries", str(inbox))

    warehouse = replace(warehouse, history=awkward_dir)
    raw_data = {
        t.name: RawTable(warehouse, t).read().toArrow().to_pylist() for t in raw_tables
    }
    _assert_tables_match(
        warehouse, tables, awkward_data.write(tmp_path / "landed", raw_data)
    )
    sql_by_job = {
        "billing": billing_sql.BILLING_INCREMENTAL_RUN,
        "finance": finance_sql.FINANCE_INCREMENTAL_RUN,
    }
    summary = tables[-1]
    expected = run_sql(sql_by_job[job], awkward_dir)
    assert_tables_equal(warehouse.read(summary), expected)
    assert_tables_equal(
        QUERIES[summary.name](warehouse.spark, warehouse.home.path), expected
    )


def test_land_command_reports_ingested_counts_without_publishing(
    run, warehouse, tmp_path, capsys
):
    for name in ("land_contractor_d", "New sender"):
        folder = tmp_path / "landing" / name
        folder.mkdir(parents=True)
        (folder / f"{'账' * 80}.csv").write_text("ref_no\nW1\nW2\n")
    run("land", "--landing", str(folder.parent))
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|land_contractor_d|1|2|" in stdout and "|Newsender|1|2|" in stdout
    assert sorted(warehouse.home.names()) == ["bronze", "state"]


def test_each_unknown_folder_gets_its_own_table_and_checkpoint(
    run, warehouse, tmp_path
):
    paths = ["land_contractor_e/1.csv", "land_contractor_E/1.csv"]
    base_file = {"arrived_at": awkward_data.TIMES[0], "file_text": "job\ndig"}
    files = {"contractor_files": [base_file | {"file_path": path} for path in paths]}
    run("land", "--deliveries", awkward_data.write(tmp_path, files))
    new_tables = [
        RawTable(warehouse, table) for table in raw_tables(warehouse)[len(ALL_FEEDS) :]
    ]
    assert sorted(
        rows(raw.read().select("_source_file", "job")) for raw in new_tables
    ) == [[(path, "dig")] for path in sorted(paths)]
    assert all((raw.state / "checkpoint").exists() for raw in new_tables)


def test_monitor_and_current_commands_maintain_optional_tables(
    run, warehouse, awkward_dir
):
    for command in ("monitor", "current", "monitor"):
        run(command, "--history", awkward_dir)
    for table, statement in {
        BILLING_QUALITY_DAILY: billing_sql.STREAM_QUALITY_MONITOR,
        CURRENT_INVOICE_LINE: finance_sql.STREAM_INVOICE_UPSERT,
        CURRENT_WORKORDER: finance_sql.STREAM_WORKORDER_UPSERT,
    }.items():
        assert_tables_equal(warehouse.read(table), run_sql(statement, awkward_dir))


def test_contractor_can_be_added_to_existing_warehouse(warehouse, awkward_dir):
    for contractors in (CONTRACTORS[:1], ALL_CONTRACTORS):
        run_contractors(warehouse, delivery_inbox(awkward_dir), contractors)
    labelled_sql = finance_sql.ONBOARD_CONTRACTOR
    valid_sql = (
        f"SELECT * EXCLUDE (_dq_reason) FROM ({labelled_sql}) WHERE _dq_reason IS NULL"
    )
    expected = run_sql(valid_sql, awkward_dir)
    assert_tables_equal(
        warehouse.read(CONTRACTOR_WORKORDER).select(expected.schema.names), expected
    )


def test_pii_merge_rerun_reports_same_outcomes(warehouse, awkward_dir):
    warehouse = replace(warehouse, history=awkward_dir)
    expected = run_sql(billing_sql.PII_MERGE_NEW_FILES, awkward_dir)
    for _ in range(2):
        assert_tables_equal(
            merge_personal_details(warehouse, delivery_inbox(awkward_dir), "1"),
            expected,
        )


@pytest.mark.parametrize("option", ["environment", "name", "history"])
def test_warehouse_rejects_invalid_options(warehouse, option):
    with pytest.raises(ValueError, match=option):
        replace(warehouse, **{option: "../prod"})


def test_queries_are_listed_and_run_by_name(spark, awkward_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split(":")[0] for line in capsys.readouterr().out.splitlines()] == [
        *QUERIES
    ]
    output = str(tmp_path / "vendors")
    main(["query", "dim_vendor", "--data", awkward_dir, "--output", output])
    assert_tables_equal(
        spark.read.parquet(output), run_sql(finance_sql.DIM_VENDOR, awkward_dir)
    )
