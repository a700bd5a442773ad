"""Executor-side Python steps run where the package is not importable.

On a cluster the package is only on the machine that builds the plan. The
page parser and the lineup solver are Python functions run on executors, so
their code must travel with the task. This test runs them in a fresh process
whose working directory and environment do not expose the package.
"""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

ROOT = Path(__file__).resolve().parent.parent

SCRIPT = """
import sys, tempfile
sys.path.insert(0, {root!r})
from icecap.session import build_session
from icecap import jobs
spark = build_session("local[2]", 4, app_name="shipping",
                      extra={{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="shipping-")}})
spark.sparkContext.setLogLevel("ERROR")
print("elements", jobs.page_elements(spark, {data!r}).count())
print("picks", jobs.best_lineups(spark, {data!r}).count())
"""


def test_python_steps_run_without_package_on_executor_path(data_root):
    data = str(data_root / "sf0.001")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(root=str(ROOT), data=data)],
                         cwd=tempfile.mkdtemp(prefix="icecap-elsewhere-"), env=env,
                         capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    counts = dict(line.split() for line in out.stdout.splitlines() if line[:1].isalpha())
    assert int(counts["elements"]) > 0
    assert int(counts["picks"]) > 0
