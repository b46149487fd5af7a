"""DuckDB reference SQL for the governance job, used by tests to compute expected results."""

from sluiceway.plans.billing.sql import BILLING_VIEWS
from sluiceway.plans.sql import with_views

GOVERNANCE_SETUP_JOB = with_views(
    """
    SELECT audience, account_id, customer_name, address,
           if(audience = 'pii_reader', contact_number, 'XXXX' || right(contact_number, 4))
               AS contact_number
    FROM (SELECT *, unnest(['engineer', 'analyst', 'pii_reader']) AS audience FROM details)""",
    BILLING_VIEWS,
)
