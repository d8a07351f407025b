"""Loading real folder trees with names that file sources skip or encode. All files are made up."""

from __future__ import annotations

import os
import tempfile

import pytest

from tenantlake.operators import ingest as IG
from tenantlake.operators import tables as T
from tenantlake.sources.tree import LISTING_TASKS, list_tree
from tenantlake.streaming import jobs as SJ

FILES = {
    "inv/OrgId=007/SyncTs=2024-01-01T09:00:00+01:00/_a b%20ä.jsonl": '{"n":1}\n{"n":1}\nbad\n',
    "inv/_archive/.old/OrgId=1/x+y%.jsonl": '{"n":2}',
    "inv/top.jsonl": "[]\n\n",
    "inv/OrgId=007/empty.jsonl": "{}",
    "inv/OrgId=007/a.json": '{"n":9}\n',
    "pay/OrgId=2/_SUCCESS.jsonl": '{"m":[1]}\r\n',
}


@pytest.fixture(scope="module")
def root():
    top = os.path.join(tempfile.mkdtemp(prefix="run-tree-"), "OrgId=wrong", "SyncTs=wrong")
    for path, text in FILES.items():
        os.makedirs(os.path.dirname(f"{top}/{path}"), exist_ok=True)
        with open(f"{top}/{path}", "w", newline="") as f:
            f.write(text)
    return top


def test_every_file_counts_under_its_own_name(spark, root):
    assert {(r.path, r.length) for r in list_tree(spark, root).collect()} == {(p, len(t.encode())) for p, t in FILES.items()}
    got = {r.path: tuple(r)[1:] for r in IG.ingest_file_tree(spark, root).collect()}
    names = list(FILES)
    size = lambda i: len(FILES[names[i]].encode())
    assert got == {
        names[0]: ("007", "2024-01-01T09:00:00+01:00", size(0), 2, 1),
        names[1]: ("1", None, size(1), 1, 0),
        names[2]: (None, None, size(2), 0, 2),
        names[5]: ("2", None, size(5), 1, 0),
    }


def test_the_tree_as_a_stream(spark, root):
    target, checkpoint = IG.new_target(spark, "inv"), tempfile.mkdtemp(prefix="run-ckpt-")
    stored = lambda: sorted(r.n for r in spark.table(T.quote(target.name)).collect())
    SJ.ingest_tree_stream(spark, root, target, checkpoint, "inv", settle_seconds=0)
    assert stored() == [1, 1, 2] and spark.table(T.quote(target.quarantine)).count() == 3
    with open(f"{root}/inv/_later.jsonl", "w") as f:
        f.write('{"n":3}\n')
    for _ in range(2):
        SJ.ingest_tree_stream(spark, root, target, checkpoint, "inv", settle_seconds=0)
        assert stored() == [1, 1, 2, 3]
    os.unlink(f"{root}/inv/_later.jsonl")


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    for i in range(150):
        (tmp_path / f"inv/OrgId={i}/deep").mkdir(parents=True)
        (tmp_path / f"inv/OrgId={i}/deep/a.jsonl").write_text("{}\n")
    (tmp_path / "inv/top.jsonl").write_text("{}\n")
    files = list_tree(spark, str(tmp_path))
    assert files.rdd.getNumPartitions() <= LISTING_TASKS
    assert {r.path for r in files.collect()} == {"inv/top.jsonl", *(f"inv/OrgId={i}/deep/a.jsonl" for i in range(150))}
