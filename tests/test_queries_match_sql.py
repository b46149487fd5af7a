"""Test that every query with a reference SQL statement returns the same result as that SQL."""

import importlib

import pytest

from sluiceway.plans.index import QUERIES
from sluiceway.settings import FILE_BYTES_PER_TASK, HOT_KEY_ROWS
from tests.comparing import assert_tables_equal, run_sql


def _get_reference_sql(name):
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(importlib.import_module(f"{package}.sql"), name.upper(), None)


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir", "sample_dir"])
def test_query_matches_reference_sql(spark, request, data, name):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(_get_reference_sql(name), data_dir)
    assert expected.num_rows or data == "empty_dir"
    assert_tables_equal(QUERIES[name](spark, data_dir), expected)


@pytest.mark.parametrize(
    "name",
    [
        "account_history",
        "account_meter_groups",
        "consumption_spike_alerts",
        "reject_billing_transaction",
        "stream_billing_routing",
        "suspect_reading_review",
        "vendor_identity_groups",
    ],
)
def test_large_data_code_paths_match_reference_sql(spark, awkward_dir, configure, name):
    configure({HOT_KEY_ROWS.key: 25, FILE_BYTES_PER_TASK.key: 700})
    assert_tables_equal(
        QUERIES[name](spark, awkward_dir),
        run_sql(_get_reference_sql(name), awkward_dir),
    )
