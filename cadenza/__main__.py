"""Run one named job from the command line and write its result as Parquet.

    spark-submit --py-files cadenza.zip cadenza_run.py JOB ROOT OUT
    python -m cadenza JOB ROOT OUT [--master local[8]]

JOB is a job name such as ``course_occupancy`` or ``audit_access``; ROOT is
the folder holding the staged tables as ``<table>.parquet``; OUT is where the
result is written.  ``python -m cadenza --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ["cadenza.plans.enrolment", "cadenza.plans.integrity", "cadenza.plans.access",
               "cadenza.plans.loading", "cadenza.plans.households", "cadenza.streaming.jobs"]


def jobs() -> dict:
    found = {}
    for m in JOB_MODULES:
        mod = importlib.import_module(m)
        for attr in dir(mod):
            if attr.endswith("_job"):
                found[attr[:-4]] = getattr(mod, attr)
    return found


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cadenza", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared folder for checkpoints when spark.checkpoint.dir is unset")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs())))
        return
    if not (args.root and args.out):
        parser.error("ROOT and OUT are required")
    from cadenza.session import build_session, checkpoint_root
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, conf=conf)
    checkpoint_root(spark)
    jobs()[args.job](spark, args.root).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
