"""Loads into tables that already hold rows: drifting types, reused load ids, streams with a declared schema."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from tenantlake.operators import ingest as IG
from tenantlake.operators import schema as SC
from tenantlake.operators import tables as T
from tenantlake.sources import landing
from tenantlake.streaming import jobs as SJ
from tests.conftest import rows_of


def _listing(spark, *files):
    """Files (name, lines) of one made-up tenant."""
    rows = []
    for name, lines in files:
        content = "".join((line if isinstance(line, str) else json.dumps(line)) + "\n" for line in lines).encode()
        rows.append((f"inv/OrgId=A/SyncTs=2024-01-02/{name}.jsonl", dt.datetime(2024, 3, 1), len(content), bytearray(content)))
    return spark.createDataFrame(rows, landing.LISTING_SCHEMA)


FIRST = [{"k": 1, "n": 1, "o": {"a": 1}, "l": [1], "t": "x"}]
LATER = [
    {"k": 2, "n": 12.75, "o": {"a": 2.5}, "l": [1, 2], "t": 5},
    {"k": 3, "n": "abc", "o": {"a": 3, "b": "new"}, "l": [1.5], "t": {"z": 1}},
    {"k": 4, "n": 7, "o": {"a": 4}, "l": [], "t": None, "extra": True},
]


def test_later_loads_keep_every_value(spark):
    for load in (IG.ingest_full, IG.ingest_incremental):
        target = IG.new_target(spark, "inv")
        load(spark, _listing(spark, ("a", FIRST)), target, "inv")
        load(spark, _listing(spark, ("b", LATER)), target, "inv")
        rows = {r.k: r for r in spark.table(T.quote(target.name)).collect()}
        assert [(rows[k].n, rows[k].n_raw) for k in (1, 2, 3, 4)] == [(1, None), (None, "12.75"), (None, '"abc"'), (7, None)]
        assert [rows[k].o and (rows[k].o.a, rows[k].o.b) for k in (1, 2, 3, 4)] == [(1, None), None, (3, "new"), (4, None)]
        assert [rows[k].o_raw for k in (1, 2, 3, 4)] == [None, '{"a": 2.5}', None, None]
        assert [rows[k].l for k in (1, 2, 3, 4)] == [[1], [1, 2], None, []]
        assert [rows[k].l_raw for k in (1, 2, 3, 4)] == [None, None, "[1.5]", None]
        assert [(rows[k].t, rows[k].t_raw) for k in (1, 2, 3, 4)] == [("x", None), ("5", None), (None, '{"z": 1}'), (None, None)]
        assert [rows[k].extra for k in (1, 2, 3, 4)] == [None, None, None, True]
        assert "k_raw" not in rows[1].asDict()


def _loaded(spark, *loads):
    """Rows by ``k`` after one load per argument, as dictionaries."""
    target = IG.new_target(spark, "inv")
    for i, lines in enumerate(loads):
        IG.ingest_full(spark, _listing(spark, (f"f{i}", lines)), target, "inv")
    return {r.k: r.asDict(recursive=True) for r in spark.table(T.quote(target.name)).collect()}


def test_values_stay_as_they_were_sent(spark):
    """Lines made up to hold numbers that no column type keeps by itself, and keys named like the columns made for them."""
    rows = _loaded(
        spark,
        ['{"k":1,"n":5,"mix":1,"e":[],"big":1,"d":0.5}', '{"k":2,"mix":{"a": 5}}', '{"k":3,"big":12345678901234567890}', '{"k":4,"d":0.12345678901234567}'],
        ['{"k":5,"n":"x","n_raw":"mine"}', '{"k":6,"n":12.0,"e":[1]}', '{"k":7,"d":9007199254740993,"mix":2.50}', '{"k":8,"d":NaN,"n":1e2,"s":[{"q":1},{"q":NaN}]}', '{"k":9, "n" : [1, 2.0 ] , "n":true, "d":null}'],
        ['{"k":10,"n_raw":7,"s":[{"q":0.1,"new":{"x":1}}]}', '{"k":11,"s":[{"q":"text"}],"load":1,"_load_id":"theirs"}'],
    )
    assert (rows[1]["mix"], rows[2]["mix"], rows[2]["mix_raw"]) == ("1", None, '{"a": 5}')
    assert (rows[1]["big"], rows[3]["big"], rows[3]["big_raw"]) == (1, None, "12345678901234567890")
    assert (rows[4]["d"], rows[4]["d_raw"]) in ((0.12345678901234567, None), (None, "0.12345678901234567"))
    assert (rows[5]["n_raw"], rows[5]["n_raw_"]) == ("mine", '"x"')
    assert (rows[6]["n"], rows[6]["n_raw_"], rows[6]["e"]) == (None, "12.0", ["1"])
    assert (rows[7]["d"], rows[7]["d_raw"], rows[7]["mix"]) == (None, "9007199254740993", "2.5")
    assert str(rows[8]["d"]) == "nan" and rows[8]["n_raw_"] == "1e2" and str(rows[8]["s"][1]["q"]) == "nan" and rows[8]["s"][0]["q"] == 1.0
    assert (rows[9]["n"], rows[9]["n_raw_"], rows[9]["d"]) == (None, "true", None)
    assert (rows[10]["n_raw"], rows[10]["s"]) == ("7", [{"q": 0.1, "new": {"x": 1}}])
    assert (rows[11]["s"], rows[11]["s_raw"], rows[11]["_load_id_"]) == (None, '[{"q":"text"}]', "theirs")
    assert rows[8]["s"][0]["new"] is None


def test_names_that_differ_by_case_are_rejected(spark):
    with pytest.raises(ValueError, match="differ only by case"):
        _loaded(spark, ['{"k":1,"Total":1}', '{"k":1,"total":1}'])


def test_retried_incremental_load_keeps_its_bad_lines(spark):
    target = IG.new_target(spark, "inv")
    files = _listing(spark, ("a", [{"k": 1}, "not json (made up)"]))
    for _ in range(2):
        result = IG.ingest_incremental(spark, files, target, "inv", load_id="retried")
        assert (result.rows, result.quarantined) == (1, 1)
        assert spark.table(T.quote(target.name)).count() == 1
        assert spark.table(T.quote(target.quarantine)).count() == 1


def test_streamed_values_do_not_depend_on_batch_sizes(spark):
    folder = tempfile.mkdtemp(prefix="run-listing-") + "/files"
    for name, lines in (("a", FIRST), ("b", LATER)):
        _listing(spark, (name, lines)).coalesce(1).write.mode("append").parquet(folder)
    listing = landing.read_listing(spark, folder)
    schema = SC.infer_payload_schema(landing.object_records(listing, "inv"))
    full = IG.new_target(spark, "inv")
    IG.ingest_full(spark, listing, full, "inv")
    columns = [c for c in spark.table(T.quote(full.name)).columns if c != T.LOAD_ID]
    for size in (1, 10):
        target = IG.new_target(spark, "inv")
        SJ.ingest_stream(SJ.stream_listing(spark, folder, "*.parquet", size), target, tempfile.mkdtemp(prefix="run-ckpt-"), "inv", schema)
        streamed = spark.table(T.quote(target.name))
        assert sorted(streamed.columns) == sorted([*columns, T.LOAD_ID])
        assert streamed.select(T.LOAD_ID).distinct().count() == (2 if size == 1 else 1)
        assert rows_of(streamed.select(*columns)) == rows_of(spark.table(T.quote(full.name)).select(*columns))
