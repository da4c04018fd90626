"""The command line: one subcommand per job that a scheduler would run."""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, to_csv

from probewatch.errors import DataQualityError
from probewatch.operators.fleet import sensor_health
from probewatch.plans.backfill import DailyReport
from probewatch.plans.gate import publish_passing_days
from probewatch.plans.incremental import IncrementalCleanTable
from probewatch.plans.investigation import investigate
from probewatch.plans.load import OnBadLine, csv_load
from probewatch.plans.reporting import (
    rebuild_from_csv,
    refresh_from_csv,
    write_qa_reports,
)
from probewatch.queries import catalog
from probewatch.rules import Rules
from probewatch.session import build_session
from probewatch.sources.staging import StagingTable
from probewatch.storage.formats import CSV_OPTIONS, write_parquet
from probewatch.storage.store import publish

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        args.command(build_session(), args)
    except DataQualityError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild staging from a folder of logger files, and write both quality reports."""
    policy = OnBadLine(args.on_bad_line)
    rebuild_from_csv(
        spark, args.landing, args.output, _build_rules(args), policy
    ).overall.show()


def _load(spark: SparkSession, args: Namespace) -> None:
    """Append the logger files that are not loaded yet to staging."""
    staging = StagingTable(spark, args.staging)
    csv_load(staging, args.landing, OnBadLine(args.on_bad_line))
    lines = (F.sum(name).alias(name) for name in ("data_lines", "bad_lines"))
    staging.ledger().groupBy("status").agg(count("*").alias("files"), *lines).show()


def _update(spark: SparkSession, args: Namespace) -> None:
    """Append the new logger files to staging, and bring both quality reports up to date."""
    staging = StagingTable(spark, args.staging)
    policy = OnBadLine(args.on_bad_line)
    refresh_from_csv(
        staging, args.landing, args.output, _build_rules(args), policy
    ).overall.show()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge staging's small files, and list those that it no longer needs."""
    print(*_open_staging_table(spark, args).compact(), sep="\n")


def _slice(spark: SparkSession, args: Namespace) -> None:
    """Show one probe's clean view between two instants, in time order."""
    rows = _open_staging_table(spark, args).time_slice(
        args.probe, args.start, args.end, _build_rules(args)
    )
    print(",".join(rows.columns))
    for (line,) in rows.select(to_csv(struct("*"), CSV_OPTIONS)).toLocalIterator():
        print(line)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement on the clean views that are stored with staging."""
    _open_staging_table(spark, args)
    spark.sql(args.statement).show(truncate=False)


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the overall and the per-probe quality report."""
    write_qa_reports(
        _open_staging_table(spark, args).flagged(_build_rules(args)), args.output
    ).overall.show()


def _investigate(spark: SparkSession, args: Namespace) -> None:
    """Write the evidence tables and each probe's findings."""
    findings = investigate(_read_staging(spark, args), args.output, _build_rules(args))
    rows = F.sum("affected_rows").alias("affected_rows")
    findings.groupBy("finding").agg(count("*").alias("probes"), rows).show()


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Write or replace the daily quality report for a range of days."""
    report = DailyReport(spark, args.output, _build_rules(args))
    days = report.run(
        _read_staging(spark, args), args.first_day, args.last_day, args.only_missing
    )
    print(f"wrote {len(days)} day(s)")


def _gate(spark: SparkSession, args: Namespace) -> None:
    """Publish the days that pass the quality tests, and show the tests that failed."""
    results = publish_passing_days(
        _read_staging(spark, args), args.output, rules=_build_rules(args)
    )
    results.filter(~col("passed")).orderBy(desc("day"), "test_name").show()


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Bring the stored clean table up to date with staging."""
    IncrementalCleanTable(spark, args.output, _build_rules(args)).catch_up(
        _read_staging(spark, args)
    )


def _health(spark: SparkSession, args: Namespace) -> None:
    """Publish each probe's current status."""
    probes = spark.read.parquet(args.probes)
    health = sensor_health(_read_staging(spark, args), probes, rules=_build_rules(args))
    publish(health, args.output, "sensor_health").groupBy("status").count().show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of Parquet tables."""
    result = catalog()[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show(truncate=False)


def _open_staging_table(spark: SparkSession, args: Namespace) -> StagingTable:
    staging = StagingTable(spark, args.staging)
    if not staging.exists():
        raise SystemExit(f"error: {args.staging} holds no staging table")
    return staging


def _read_staging(spark: SparkSession, args: Namespace) -> DataFrame:
    return _open_staging_table(spark, args).scan()


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)


def _build_rules(args: Namespace) -> Rules:
    return Rules(**{field.name: getattr(args, field.name) for field in fields(Rules)})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="probewatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    limits = argparse.ArgumentParser(add_help=False)
    for field in fields(Rules):
        option = f"--{field.name.replace('_', '-')}"
        limits.add_argument(
            option, type=field.type, default=field.default, help="default: %(default)s"
        )
    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument(
        "--on-bad-line",
        choices=[policy.value for policy in OnBadLine],
        default=OnBadLine.REFUSE_FILE.value,
        help="refuse the line's file (default), quarantine the line, or fail the load",
    )

    def add(
        command: Command, paths: Sequence[str], *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
            parents=options,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    add(_rebuild, ["landing", "output"], limits, loading)
    add(_load, ["landing", "staging"], loading)
    add(_update, ["landing", "staging", "output"], limits, loading)
    add(_compact, ["staging"])
    add(_sql, ["staging", "statement"])
    for command in (_report, _investigate, _gate, _refresh):
        add(command, ["staging", "output"], limits)
    add(_health, ["staging", "probes", "output"], limits)

    time_slice = add(_slice, ["staging"], limits)
    time_slice.add_argument("probe", type=int)
    for bound in ("start", "end"):
        time_slice.add_argument(
            bound, type=_instant, help="an ISO time, UTC without an offset"
        )

    backfill = add(_backfill, ["staging", "output"], limits)
    backfill.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    backfill.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    backfill.add_argument(
        "--only-missing", action="store_true", help="skip finished days"
    )

    query = add(_query, [])
    query.add_argument("name", choices=catalog(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    query.epilog = "queries:\n" + "\n".join(
        f"  {name:26}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in catalog().items()
    )
    return parser
