"""The command-line runner writes a job's result and passes parameters through."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tessera.jobs import available_jobs

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_jobs_are_discovered():
    jobs = available_jobs()
    for name in ("profile_points", "pagerank_link_lines", "train_logistic", "stream_read_log_counts"):
        assert name in jobs


def test_runner_writes_output_and_resumable_state(spark, sf0001):
    out = tempfile.mkdtemp(prefix="job-")
    cmd = [sys.executable, "-m", "tessera.jobs", "pagerank_link_lines", "--data", sf0001,
           "--output", os.path.join(out, "ranks"), "--set", "rounds=2",
           "--set", f"state_path={os.path.join(out, 'state')}", "--master", "local[2]"]
    env = dict(os.environ, PYTHONPATH=ROOT)
    subprocess.run(cmd, check=True, env=env, capture_output=True, timeout=600)
    ranks = spark.read.parquet(os.path.join(out, "ranks"))
    assert ranks.columns == ["node", "rank"] and ranks.count() > 0
    rounds = sorted(os.listdir(os.path.join(out, "state", "ranks")))
    assert rounds == ["round=0", "round=1", "round=2"]
