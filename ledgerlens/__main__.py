"""Run one job from the command line.

    python -m ledgerlens list
    python -m ledgerlens run <job> <data_dir> [--option NAME=VALUE ...] [--out DIR] [--show N]

``run`` writes the job's result as Parquet to a new snapshot of the folder ``--out``
when given (``ledgerlens.sources.snapshots.latest`` finds the last one), and prints its first ``--show`` rows otherwise.  Each ``--option`` sets
one of the job's further parameters; the value is a JSON object or
list, or plain text.  Under ``spark-submit`` the
cluster's session settings apply.
"""

from __future__ import annotations

import argparse
import inspect
import json

from ledgerlens.plans import churn, cleaning, experiments, reports, retail, sales, streaming
from ledgerlens.sources.snapshots import new_snapshot, publish

MODULES = (retail, sales, experiments, cleaning, churn, reports, streaming)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters.values())
            if (fn.__module__ == mod.__name__ and not name.startswith("_")
                    and [p.name for p in params[:2]] == ["spark", "data_dir"]
                    and inspect.signature(fn).return_annotation == "DataFrame"):
                found[name] = fn
    return found


def option(text: str) -> tuple[str, object]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    # text that is no JSON object or list stays text: a report prefix of 03 is no number
    return name, json.loads(value) if value[:1] in ("{", "[") else value


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--option", type=option, action="append", default=[])
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.cmd == "list":
        print("\n".join(sorted(registry)))
        return
    from ledgerlens.session import build_session
    spark = build_session()
    df = registry[args.job](spark, args.data_dir, **dict(args.option))
    if args.out:
        snapshot = new_snapshot(spark, args.out)
        df.write.parquet(snapshot)
        publish(spark, snapshot)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
