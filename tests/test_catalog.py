"""Tests for catalog table registration and the reports that read tables through the catalog."""

import json
import math
from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import col, lit, raise_error, when

from sluiceway.cli import main
from sluiceway.operators.differences import differences, prune_unchanged_partitions
from sluiceway.plans.billing import bills
from sluiceway.plans.billing.jobs import run_billing
from sluiceway.plans.billing.tables import BILLING_TABLES, BILLING_TRANSACTION
from sluiceway.plans.company import environments, queries
from sluiceway.plans.company.rebuild import rebuild_all
from sluiceway.plans.landing.deliveries import delivery_inbox
from tests import awkward_data
from tests.comparing import create_df, sorted_tuples, rows


def _files(**text_by_folder):
    """Build delivery tables with one synthetic file for each given landing folder."""
    tables = {}
    for folder, text in text_by_folder.items():
        file = {
            "file_path": f"land_{folder}/{len(text)}",
            "arrived_at": awkward_data.TIMES[0],
        }
        tables.setdefault(f"{folder.split('_')[0]}_files", []).append(
            file | {"file_text": text}
        )
    return tables


def test_job_registers_its_tables_in_catalog(spark, warehouse, tmp_path, capsys):
    csv_texts = [
        "account_id,meter_id\n1,M1",
        "account_id,read_type,meter_id\n1,estimated,M2",
    ]
    raw_table = f"{warehouse.database('bronze')}.billing_raw"
    silver_db = warehouse.database("silver")
    for text in csv_texts:
        inbox = delivery_inbox(
            awkward_data.append_part_file(tmp_path / "in", _files(billing=text))
        )
        run_billing(warehouse, inbox)
        assert rows(spark.table(f"{silver_db}.dim_customer_account")) == [
            ("1", text[-2:], None)
        ]
    assert rows(spark.sql(f"SELECT read_type FROM {raw_table}")) == [
        (None,),
        ("estimated",),
    ]
    descriptions = {
        table.name: table.description for table in spark.catalog.listTables(silver_db)
    }
    assert descriptions == {
        t.name: t.description for t in BILLING_TABLES if t.layer == "silver"
    }

    unregistered = replace(warehouse, name="later_session")
    statement = (
        f"SELECT max(read_type) FROM {unregistered.database('bronze')}.billing_raw"
    )
    main(
        [
            "sql",
            statement,
            "--root",
            unregistered.root,
            "--catalog-name",
            unregistered.name,
        ]
    )
    assert "estimated" in capsys.readouterr().out


def test_environment_diff_processes_only_data_affected_by_pending_files(
    spark, tmp_path, monkeypatch
):
    def spy_label_bills(candidates):
        ranked_counts.append(candidates.count())
        return label_bills(candidates)

    def spy_differences(old, new, key, tolerance):
        compared_counts[key] = old.count(), new.count()
        return differences(old, new, key, tolerance)

    history = [
        {
            "account_id": str(account),
            "billing_period": f"2024-0{month}",
            "_source_file": "earlier",
        }
        | {"_ingest_ts": awkward_data.TIMES[0]}
        for account in range(50)
        for month in (1, 2, 3)
    ]
    files = _files(
        billing="account_id,billing_period,service_zone\n1,2024-03,South\n1,2024-04,"
    )
    data_dir = awkward_data.write(tmp_path, {"billing_raw": history} | files)
    ranked_counts = []
    compared_counts = {}
    label_bills = bills.label_bills
    monkeypatch.setattr(bills, "label_bills", spy_label_bills)
    monkeypatch.setattr(environments, "differences", spy_differences)
    report = {
        row[0]: row[1:]
        for row in queries.environment_diff_job(spark, data_dir).collect()
    }
    assert report["billing_transaction"] == (150, 151, 1, 0, 1, 149)
    assert report["reject_billing_transaction"] == (0, 1, 1, 0, 0, 0)
    assert (ranked_counts, compared_counts[BILLING_TRANSACTION.key]) == (
        [150, 3],
        (50, 51),
    )


def test_prunes_only_partitions_with_identical_rows_and_duplicate_counts(spark):
    unchanged = [
        ("alike", "a", None),
        ("alike", None, None),
        ("alike", "a", None),
        (None, "a", "b"),
    ]
    old = [
        ("null", "a", None),
        ("cut", "ab", "c"),
        ("case", "a", ""),
        *[("pair", "a", "a")] * 2,
    ]
    new = [
        ("null", None, "a"),
        ("cut", "a", "bc"),
        ("case", "A", ""),
        *[("pair", "b", "b")] * 2,
    ]
    old += [("gone", "a", "b"), ("copies", "a", "b")]
    new += [("come", "a", "b"), *[("copies", "a", "b")] * 2]
    schema = "part string, one string, other string"
    dfs = (
        create_df(spark, data, schema)
        for data in (unchanged + old, new + unchanged[::-1])
    )
    remaining = [rows(df) for df in prune_unchanged_partitions(*dfs, "part")]
    assert remaining == [sorted_tuples([unchanged[-1], *data]) for data in (old, new)]


def test_skips_checksum_for_newly_added_partition(spark):
    old = spark.range(1).select(col("id").alias("part"), lit("a").alias("value"))
    value = when(col("id") == 0, "a").otherwise(raise_error("read in vain"))
    new = spark.range(2).select(col("id").alias("part"), value.alias("value"))
    remaining = [
        rows(df.select("part")) for df in prune_unchanged_partitions(old, new, "part")
    ]
    assert remaining == [[], [(1,)]]


def test_diff_compares_rows_by_key_with_tolerance_or_as_multisets(spark):
    def count_changes(old, new, *key):
        dfs = (create_df(spark, data, "id int, value double") for data in (old, new))
        changes = differences(*dfs, key, tolerance=1e-9).collect()
        return Counter(
            {(row.change_kind, (row.old or row.new).id): row.copies for row in changes}
        )

    unchanged = [(None, None), (1, math.nan)]
    old = [(2, 1e12), (3, math.inf), (4, None)]
    new = [(2, 1e12 + 1), (3, 1.0), (4, 0.0)]
    assert count_changes(unchanged + old, unchanged + new, "id") == {
        ("changed", 3): 1,
        ("changed", 4): 1,
    }
    assert count_changes(unchanged * 3 + old[:1], unchanged * 3 + old[:1] * 3) == {
        ("added", 2): 2
    }
