"""Run one job from the command line.

    python -m roadrisk list
    python -m roadrisk run geofence.geofence_events /data/tables --show 20
    python -m roadrisk run accidents.top_parishes /data/tables --out /data/reports/top_parishes

A job is ``<module>.<function>`` of ``roadrisk.plans`` taking
``(spark, data_dir)``.  ``--out`` writes the result as Parquet (a new folder
that must not exist yet); otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from . import plans
from .session import build_session


def jobs() -> dict[str, object]:
    """Every public ``(spark, data_dir, ...)`` function of the plan modules."""
    found = {}
    for info in pkgutil.iter_modules(plans.__path__):
        if info.name.endswith("_sql") or info.name == "staging":
            continue
        module = importlib.import_module(f"{plans.__name__}.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[f"{info.name}.{name}"] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m roadrisk", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--checkpoint-dir", help="shared folder for state and staged tables")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n\n")[0].replace("\n", " ")
            print(f"{name:50s} {doc}")
        return
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
