"""Tests that streaming matches batch results regardless of micro-batch boundaries or failures."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from sluiceway.plans.billing import flows, sql, tables
from sluiceway.plans.billing import queries as billing
from sluiceway.plans.billing.jobs import report_expectations
from sluiceway.plans.finance import queries as finance
from sluiceway.plans.finance import sql as finance_sql
from sluiceway.settings import FILES_PER_INCREMENT
from sluiceway.sources.datasets import stream_raw
from sluiceway.storage.warehouse import MONTH, overwrite
from sluiceway.streaming.flows import Flow, Increment, compact, run_flows
from tests import awkward_data
from tests.comparing import assert_tables_equal, rows, run_sql


@pytest.fixture
def in_increments(awkward, tmp_path, configure):
    """Return a function that writes the edge-case data as a given number of micro-batches."""

    def write_batches(num_batches):
        configure({FILES_PER_INCREMENT.key: 1})
        for part in awkward_data.split(awkward, num_batches):
            awkward_data.append_part_file(tmp_path / "data", part)
        return str(tmp_path / "data")

    return write_batches


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (billing.pii_customer, sql.PII_CUSTOMER),
        (billing.stream_billing_routing, sql.STREAM_BILLING_ROUTING),
        (billing.stream_consumption_summary, sql.STREAM_CONSUMPTION_SUMMARY),
        (billing.stream_quality_monitor, sql.STREAM_QUALITY_MONITOR),
        (finance.stream_invoice_upsert, finance_sql.STREAM_INVOICE_UPSERT),
        (finance.stream_workorder_upsert, finance_sql.STREAM_WORKORDER_UPSERT),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_stream_matches_batch_with_late_data_across_micro_batches(
    spark, in_increments, query, statement
):
    data_dir = in_increments(3)
    assert_tables_equal(query(spark, data_dir), run_sql(statement, data_dir))


def test_flow_recovers_from_failure_after_each_write(
    warehouse, in_increments, monkeypatch
):
    data_dir = in_increments(2)
    original_append = Increment.append
    injected_failures = set()

    def append_then_fail_once(increment, table, df):
        original_append(increment, table, df)
        if (increment.is_first, table) not in injected_failures:
            injected_failures.add((increment.is_first, table))
            raise OSError("cut off")

    monkeypatch.setattr(Increment, "append", append_then_fail_once)
    raw_df = stream_raw(warehouse.spark, data_dir, tables.BILLING_RAW)
    while True:
        try:
            run_flows(warehouse, [flows.with_summary(flows.bill_routing_flow(raw_df))])
            break
        except StreamingQueryException as error:
            assert "OSError: cut off" in str(error)

    assert len(injected_failures) == 6
    for table, statement in {
        tables.BILLING_TRANSACTION: sql.BILLING_TRANSACTION,
        tables.REJECT_BILLING_TRANSACTION: sql.REJECT_BILLING_TRANSACTION,
        tables.FCT_CONSUMPTION_BILLING: sql.FCT_CONSUMPTION_BILLING,
    }.items():
        assert_tables_equal(
            warehouse.read(table).drop("_rejected_at"), run_sql(statement, data_dir)
        )


def test_streamed_bills_are_ranked_and_partitioned_by_month_in_one_shuffle(
    warehouse, tmp_path, monkeypatch, capsys
):
    def explain_and_overwrite(df, path, partition_by=()):
        if MONTH in partition_by:
            df.explain()
        overwrite(df, path, partition_by)

    monkeypatch.setattr("sluiceway.streaming.flows.overwrite", explain_and_overwrite)
    for zone, ingest_ts in zip(("East", None), awkward_data.TIMES):
        bills = [
            {"account_id": account, "billing_period": month, "amount_billed": amount}
            | {"service_zone": zone, "_ingest_ts": ingest_ts, "_source_file": "export"}
            for account in ("1", "", None)
            for month in ("2024-01", "2024-13", "", None)
            for amount in ("2.5", "2.5", None)
        ]
        data_dir = awkward_data.append_part_file(
            tmp_path / "data", {"billing_raw": bills}
        )
        raw_df = stream_raw(warehouse.spark, data_dir, tables.BILLING_RAW)
        run_flows(warehouse, [flows.with_summary(flows.bill_flow(raw_df))])
        summary_df = warehouse.read(tables.FCT_CONSUMPTION_BILLING)
        assert_tables_equal(
            summary_df, run_sql(sql.STREAM_CONSUMPTION_SUMMARY, data_dir)
        )
        plan = capsys.readouterr().out
        assert plan.count("Exchange") == 1 and "partial_max" in plan

    partitions_df = warehouse.versions(tables.BILLING_TRANSACTION).select(
        MONTH, "billing_period"
    )
    assert rows(partitions_df.distinct()) == [
        ("2024-01", "2024-01"),
        ("other", ""),
        ("other", "2024-13"),
    ]


def test_replaying_first_micro_batch_is_idempotent(warehouse, awkward_dir):
    def fail_step(_increment, _table):
        raise OSError("cut off")

    def run(last_step):
        flow = flows.missing_account_flow(raw_df)
        run_flows(
            warehouse,
            [replace(flow, steps={**flow.steps, tables.PII_CUSTOMER: last_step})],
        )

    raw_df = stream_raw(warehouse.spark, awkward_dir, tables.BILLING_RAW)
    with pytest.raises(StreamingQueryException, match="cut off"):
        run(fail_step)
    run(lambda _increment, _table: None)
    quarantined_df = warehouse.read(tables.REJECT_CUSTOMER_RAW).drop("_rejected_at")
    assert_tables_equal(quarantined_df, run_sql(sql.REJECT_CUSTOMER_RAW, awkward_dir))


def test_full_refresh_runs_only_on_request_or_table_definition_change(
    warehouse, awkward, awkward_dir
):
    batches = []

    def record_batch(increment, _table):
        aqe_enabled = increment.rows.sparkSession.conf.get("spark.sql.adaptive.enabled")
        batches.append((increment.rows.count(), aqe_enabled))

    raw_df = stream_raw(warehouse.spark, awkward_dir, tables.BILLING_RAW)
    flow = Flow("notes", raw_df, {tables.PII_CUSTOMER: record_batch})
    for full_refresh in (False, False, True):
        run_flows(warehouse, [flow], full_refresh)
    assert len(batches) == 2
    rekeyed_table = replace(
        tables.PII_CUSTOMER, key=("account_id", "address"), order=("_ingest_ts",)
    )
    run_flows(warehouse, [replace(flow, steps={rekeyed_table: record_batch})])
    assert batches == [(len(awkward["billing_raw"]), "true")] * 3


def test_small_micro_batch_writes_only_changed_rows(spark, warehouse, tmp_path):
    def ingest(bills):
        data_dir = awkward_data.append_part_file(input_dir, {"billing_raw": bills})
        raw_df = stream_raw(spark, data_dir, tables.BILLING_RAW)
        bill_flow = flows.with_summary(flows.bill_routing_flow(raw_df))
        run_flows(
            warehouse,
            [bill_flow, flows.account_flow(raw_df), flows.personal_flow(raw_df)],
        )
        return set(Path(warehouse.root).rglob("*.parquet"))

    def make_bill(account, month, zone="East", time_index=0):
        key = {"account_id": str(account), "billing_period": f"2024-{month:02}"}
        return key | {
            "service_zone": zone,
            "_ingest_ts": awkward_data.TIMES[time_index],
        }

    input_dir = tmp_path / "data"
    history = [
        make_bill(account, month) for account in range(2000) for month in (1, 2, 13)
    ]
    initial_files = ingest([make_bill(0, 9, "Gone"), *history])
    unaffected_files = [
        file
        for file in initial_files
        if "_month=" in str(file) and "2024-09" not in str(file)
    ]
    original_contents = {file: file.read_bytes() for file in unaffected_files}
    for file, content in original_contents.items():
        # Deliberately corrupt the file so that reading an unaffected month partition would fail.
        file.write_bytes(bytes(len(content)))
    changed_files = ingest([make_bill(0, 9, time_index=1)]) ^ initial_files
    assert rows(report_expectations(warehouse)) == [
        ("no_negative_consumption", 0, 0, 6001, 6001)
    ]
    for file, content in original_contents.items():
        file.write_bytes(content)

    # One row for each of four tables, plus two summary rows: one zone added and one removed.
    assert sum(pq.read_metadata(file).num_rows for file in changed_files) == 6
    assert warehouse.read(tables.BILLING_TRANSACTION).count() == 6001
    summary_df = warehouse.read(tables.FCT_CONSUMPTION_BILLING)
    assert rows(summary_df.select("service_zone").distinct()) == [("East",)]


def test_compaction_preserves_rows_and_stream_progress_even_if_interrupted(
    warehouse, awkward, tmp_path, monkeypatch
):
    def fail_after_partial_append(increment, table, df):
        original_append(increment, table, df.limit(1))
        raise OSError("cut off")

    def ingest_and_verify(part):
        raw_df = stream_raw(
            warehouse.spark,
            awkward_data.append_part_file(input_dir, part),
            tables.BILLING_RAW,
        )
        run_flows(warehouse, upsert_flows := [flows.personal_flow(raw_df)])
        assert_tables_equal(
            warehouse.read(tables.PII_CUSTOMER),
            run_sql(sql.PII_CUSTOMER, str(input_dir)),
        )
        return upsert_flows

    input_dir = tmp_path / "data"
    parts = awkward_data.split(awkward, 4)
    original_append = Increment.append
    ingest_and_verify(parts[0])
    compact(warehouse, ingest_and_verify(parts[1]))
    assert warehouse.increments(tables.PII_CUSTOMER) == [0]
    upsert_flows = ingest_and_verify(parts[2])
    assert sorted(warehouse.increments(tables.PII_CUSTOMER)) == [0, 2]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="cut off"):
        patch.setattr(Increment, "append", fail_after_partial_append)
        compact(warehouse, upsert_flows)
    ingest_and_verify(parts[3])
