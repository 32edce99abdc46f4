"""Command-line interface for configuring and running jobs."""

import argparse
import inspect
import logging
import re
import signal
import threading
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import SparkSession

from tickertone.plans import (
    backtest,
    dashboard,
    history,
    ingest,
    learning,
    messages,
    news,
    peers,
    quality,
    scoring,
    signals,
    streams,
)
from tickertone.session import build_session, temporary_stages
from tickertone.settings import Settings

_JOB_MODULES = (
    ingest,
    messages,
    scoring,
    signals,
    streams,
    dashboard,
    history,
    quality,
    backtest,
    news,
    peers,
    learning,
)

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def jobs() -> dict[str, Callable]:
    """Return all jobs by name: the functions in `plans` that take `(spark, data_dir, settings)`."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)
        == ["spark", "data_dir", "settings"]
    }


def duration(text: str) -> timedelta:
    """Parse a duration such as "90s", "5m" or "2 hours"."""
    match = re.fullmatch(r"(\d+(?:\.\d+)?) ?([smhd][a-z]*)", text)
    if not match or not _DURATION_UNITS[match[2][0]].startswith(match[2]):
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2][0]]: float(match[1])})


def comma_list(text: str) -> tuple[str, ...]:
    """Split `text` on commas without trimming whitespace."""
    return tuple(text.split(","))


def assignment(text: str) -> tuple[str, str]:
    """Parse "key=value" into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one option per `Settings` field."""
    job_help = [
        f"  {name:28}{job.__doc__.splitlines()[0]}" for name, job in jobs().items()
    ]
    parser = argparse.ArgumentParser(
        prog="tickertone",
        description="Market signals from quotes and news headlines, on Spark.",
        epilog="\n".join(["jobs:", *job_help]),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs(), metavar="JOB", help="one of the jobs listed below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="folder with the input tables"
    )
    parser.add_argument(
        "--save", metavar="PATH", help="write the result to this new Parquet folder"
    )
    parser.add_argument(
        "--conf",
        metavar="KEY=VALUE",
        type=assignment,
        action="append",
        help="a Spark setting",
    )
    converters = {timedelta: duration, tuple: comma_list, int: int, float: float}
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        type_ = type(setting.default)
        help_text = setting.metadata["help"] + (
            " (default: %(default)s)" if setting.default else ""
        )
        kwargs = (
            {"action": "store_true"}
            if type_ is bool
            else {"type": converters.get(type_, str)}
        )
        parser.add_argument(flag, default=setting.default, help=help_text, **kwargs)
    return parser


def register_shutdown_handlers(spark: SparkSession) -> None:
    """Stop streaming queries gracefully on SIGINT or SIGTERM so that the job returns."""

    def stop_all() -> None:
        for query_or_session in spark.streams.active or [spark]:
            query_or_session.stop()

    # Use a new thread: the main one is blocked in a Spark call, so a handler cannot make another.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: threading.Thread(target=stop_all).start())


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, then save its result or show its first rows."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        settings = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickertone").setLevel(logging.INFO)

    spark = build_session(f"tickertone {args.job}", dict(args.conf or []))
    job = jobs()[args.job]
    is_live = settings.live or job is streams.live_broker_signals
    if is_live:
        register_shutdown_handlers(spark)
    with temporary_stages():
        result = job(spark, args.data_dir, settings)
        if args.save:
            result.write.parquet(args.save)
        elif not is_live:
            result.show(truncate=False)
