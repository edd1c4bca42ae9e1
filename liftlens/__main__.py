"""Run a job from the command line.

    python -m liftlens list
    python -m liftlens run department_workload /path/to/tables [--rows 50]

Jobs are the functions of ``liftlens.plans`` that take ``(spark, data_dir)``.
"""

from __future__ import annotations

import argparse
import inspect

from liftlens.plans import bundles, current, enrichment, exports, filtering, mail, process, profiling, status

_MODULES = (status, enrichment, process, filtering, profiling, mail, current, exports, bundles)


def jobs() -> dict[str, object]:
    """Job name -> function: plan functions of ``(spark, data_dir, ...)`` that return a DataFrame."""
    out = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame"):
                out[name] = fn
    return dict(sorted(out.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m liftlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and show its rows")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name:32s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    from liftlens.session import local_session

    spark = local_session()
    registry[args.job](spark, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
