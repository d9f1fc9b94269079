"""Tests that jobs modifying a store in place preserve its integrity."""

from __future__ import annotations

import pytest

from feedmart.model import (
    BLOCKLISTS,
    MALWARE,
)
from feedmart.operators.constraints import ConstraintError, orphan_keys
from feedmart.plans import etl, maintenance, warehouse
from tests.support import assert_rows_equal, day, populate_store


def test_rebuild_and_expiry_require_full_model_and_leave_no_orphan_keys(spark, store):
    model = BLOCKLISTS.with_record_type(etl.PHISHING)
    malware_rows = [("shared", day(1)), ("live", day(99))]
    populate_store(
        store,
        {
            MALWARE.lake: malware_rows,
            etl.PHISHING.lake: [("shared", day(99)), ("own", day(99))],
        },
    )
    warehouse.load_targets(store, day(99), model.targets)

    for job in (warehouse.rebuild_warehouse, maintenance.expire_delisted_entries):
        with pytest.raises(ConstraintError, match="also holds phishing"):
            job(spark, store.root, store.root)
        job(spark, store.root, store.root, model=model)
        assert orphan_keys(store.read_all(model.warehouse), model.facts).isEmpty()
    assert_rows_equal(store.read(MALWARE.lake), malware_rows[1:])
