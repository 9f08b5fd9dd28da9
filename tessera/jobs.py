"""Run any job as a submitted application.

    spark-submit --py-files tessera.zip tessera/jobs.py pagerank_link_lines \\
        --data hdfs:///exports/2026-03 --output hdfs:///reports/ranks \\
        --set rounds=20 --set state_path=hdfs:///state/ranks

``--data`` is the folder holding the raw tables, ``--output`` where the
result table is written (Parquet; an existing path is an error), and each
``--set name=value`` is passed to the job as a keyword argument (paths for
quarantines, saved models and resumable state among them). Without
``--output`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import sys
from collections.abc import Callable

from tessera.plans import current, graphs, imports, libsvm, models, profiles, readers, readlogs, segments, training
from tessera.session import build_session
from tessera.streaming import jobs as streaming

JOB_MODULES = (imports, profiles, models, training, graphs, readlogs, readers, current, segments, libsvm, streaming)


#: Functions of these modules that only prepare the input of jobs.
INPUTS = {"all_snapshot_points", "current_profiles", "doc_edges", "events", "held_out_scored", "link_lines", "page_edges", "points",
          "read_logs", "registry", "saved_model", "snapshot_points", "snapshot_records", "standardized_points",
          "stream_table", "update_summaries", "usable_models", "valid_period_records"}


def available_jobs() -> dict[str, Callable]:
    """Every public job function of ``(spark, data_dir, **params)``."""
    found: dict[str, Callable] = {}
    for module in JOB_MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and name[0] != "_" and name not in INPUTS and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code and code.co_varnames[:2] == ("spark", "data_dir"):
                    found[name] = fn
    return found


def _value(job: Callable, name: str, text: str):
    """A parameter's value: text where the job wants text (``day=20260302``), else a Python literal."""
    wanted = str(inspect.signature(job).parameters[name].annotation)
    if "str" in wanted and "Sequence" not in wanted and "list" not in wanted:
        return text
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tessera.jobs", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding the raw tables")
    parser.add_argument("--output", help="where to write the result table")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="keyword argument for the job")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    params = dict(kv.split("=", 1) for kv in args.set)
    spark = build_session(f"tessera-{args.job}", master=args.master)
    result = jobs[args.job](spark, args.data, **{k: _value(jobs[args.job], k, v) for k, v in params.items()})
    if args.output:
        result.write.mode("error").parquet(args.output)
    else:
        result.show(20, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
