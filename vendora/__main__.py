"""Run one job from the command line.

    python -m vendora JOB FOLDER [--as-of DATE] [--start DATE] [--end DATE] [--dates DATE ...]
                                 [--warehouse PATH] [--database NAME] [--output PATH] [--show N]

JOB is the name of a job function in ``vendora.plans`` or ``vendora.streaming``
(for example ``full_medallion_run``, ``top_products_month`` or
``load_new_files``); FOLDER holds the input tables. Dates are YYYY-MM-DD, or
``none`` in ``--dates`` for the rows without a date; an option that the job
does not take is an error. The result is written as Parquet to ``--output`` or
its first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vendora.plans import cleansing, conformed, customers, landing, medallion, nightly, reporting, star, upkeep
from vendora.streaming import jobs as streaming_jobs

_MODULES = (cleansing, conformed, customers, landing, medallion, nightly, reporting, star, upkeep, streaming_jobs)


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every public function of the job modules whose first parameters are (spark, directory)."""
    found: dict[str, Callable[..., DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "directory"] and sig.return_annotation in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def _date_or_none(text: str) -> dt.date | None:
    return None if text == "none" else dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m vendora", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("folder")
    for name in ("--as-of", "--start", "--end"):
        parser.add_argument(name, type=dt.date.fromisoformat)
    parser.add_argument("--dates", type=_date_or_none, nargs="+", help="sale dates to reload")
    parser.add_argument("--warehouse", help="folder for the layers that the job writes")
    parser.add_argument("--database", help="catalog database to register them in")
    parser.add_argument("--output", default=None, help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    options = {k: getattr(args, k) for k in ("as_of", "start", "end", "dates", "warehouse", "database")}
    kwargs = {k: v for k, v in options.items() if v is not None}
    unknown = kwargs.keys() - inspect.signature(jobs[args.job]).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"vendora-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.folder, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
