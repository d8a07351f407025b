"""Python code that runs on executors must load where the package is not installed."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from pyspark import cloudpickle

from tenantlake.sources import generated
from tenantlake.streaming import jobs


def test_worker_functions_load_without_the_package():
    payload = cloudpickle.dumps((generated.TenantRowGenerator.func, jobs._mark_late_arrivals))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    probe = (
        "import pickle, sys\n"
        "gen, mark = pickle.loads(sys.stdin.buffer.read())\n"
        "assert 'tenantlake' not in sys.modules\n"
        "rows = list(gen().eval(3, 'org', 'writer', 'seed'))\n"
        "assert len(rows) == 3 and all(r[1] == 'org' for r in rows)\n"
        "print('ok')\n"
    )
    done = subprocess.run(
        [sys.executable, "-c", probe], input=payload, capture_output=True, cwd=tempfile.gettempdir(), env=env, timeout=120
    )
    assert done.returncode == 0, done.stderr.decode()
    assert done.stdout.decode().strip() == "ok"
