"""Test that ERP pages with type mismatches do not affect valid pages. All pages are synthetic."""

import json

import pytest

from sluiceway.plans.finance.jobs import run_finance
from sluiceway.plans.finance.queries import finance_incremental_run
from sluiceway.plans.finance.tables import ERP_FEED, FCT_SPEND
from sluiceway.plans.landing.deliveries import delivery_inbox
from sluiceway.plans.landing.queries import erp_schema_inference
from tests import awkward_data
from tests.comparing import rows

INVOICE = {
    "invoice_id": "I1",
    "site_zone": "East",
    "payment_terms": "NET30",
    "vendor": {"id": "V1", "tax_registered": True},
    "line_items": [{"qty": 2, "unit_cost": 3, "tax_rate": 0.09}],
}
VALID_PAGE = {"meta": {"extract_id": "X", "page": 1}, "data": [INVOICE]}
ILL_TYPED_PAGES = {
    "text for data": {"data": "unavailable"},
    "object for data": {"data": {"code": 500}},
    "text for an invoice": {"data": ["oops"]},
    "list for meta": {"meta": [1]},
    "text for a vendor": {"data": [{"vendor": "V9"}]},
    "text for lines": {"data": [{"line_items": "none"}]},
}


def _files(**pages):
    arrived_at = awkward_data.TIMES[0]
    files = [
        {
            "file_path": f"land_erp/{name}",
            "arrived_at": arrived_at,
            "file_text": json.dumps(page),
        }
        for name, page in pages.items()
    ]
    return {"erp_files": files}


def test_both_finance_jobs_publish_spend_from_valid_pages(spark, warehouse, tmp_path):
    data_dir = awkward_data.write(tmp_path, _files(good=VALID_PAGE, **ILL_TYPED_PAGES))
    run_finance(warehouse, delivery_inbox(data_dir))
    expected = [("East", None, 6.0, None, None, None)]
    assert rows(warehouse.read(FCT_SPEND)) == expected
    assert rows(finance_incremental_run(spark, data_dir)) == expected


def test_schema_inference_includes_fields_nested_in_mixed_type_array(spark, tmp_path):
    def infer_schema(**pages):
        data_dir = awkward_data.write(tmp_path, _files(**pages))
        return dict(erp_schema_inference(spark, data_dir).collect())

    mixed_schema = infer_schema(
        good=VALID_PAGE, bad={"data": ["oops", [7, {"inner": 1}]]}
    )
    assert mixed_schema == infer_schema(good=VALID_PAGE) | {"data.inner": "bigint"}
