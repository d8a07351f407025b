"""Repairs of the shared table, repeated merges and open balances, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import json
from tenantlake.operators import repairs as R
from tenantlake.operators import tables as T
from tests.conftest import rows_of


def test_every_committed_row_stays_once(spark):
    log = spark.createDataFrame([("L1", "A", "completed"), ("L2", "A", "failed"), ("L3", "B", "completed")], "load_id string, org_id string, status string")
    given = [("a", "A", "L1"), ("a", "A", "L2"), ("a", "C", "L3"), ("b", "C", "L3"), ("b", "C", "L3"), ("c", "B", None), ("c", "A", None), ("d", "A", "L2"), ("d", "A", "L9")]
    rows = spark.createDataFrame([(i, org, 1.0, "w", "t", load) for i, org, load in given], "id string, org_id string, value double, source string, ts string, load_id string")
    kept, aside = R.split_copies(rows, log)
    assert rows_of(kept.select("id", "org_id", "load_id")) == [("a", "A", "L1"), ("b", "B", "L3"), ("c", "A", None)]
    assert rows_of(aside.select("id", "org_id", "load_id", "copies", "cause")) == [
        ("a", "A", "L2", 1, "uncommitted"), ("a", "C", "L3", 1, "repeated"), ("b", "C", "L3", 1, "repeated"),
        ("c", "B", None, 1, "repeated"), ("d", "A", "L2", 1, "uncommitted"), ("d", "A", "L9", 1, "uncommitted"),
    ]


def _versions(spark, *rows):
    full = [(org, i, dt.datetime(2024, 1, day), "2024", dt.datetime(2024, 1, day), f"f{day}", i, status, 10.0, " eur", None, due, None, None) for org, i, day, status, due in rows]
    return spark.createDataFrame(full, "org_id string, invoice_id bigint, updated_at timestamp, _sync_ts string, modification_time timestamp, path string, line_no int, "
                                       "status string, total double, currency string, invoice_date string, due_date string, customer_id bigint, credits bigint")
