"""The command line. Each command runs one job and prints its outcome as one line of JSON."""

from __future__ import annotations

import argparse
import datetime as dt
import json
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from tallyhouse import schemas
from tallyhouse.operators.changes import transactions_as_of
from tallyhouse.operators.reports import DEFAULT_DAYS, DEFAULT_TOP_N
from tallyhouse.plans import (
    audit,
    capacity,
    daily_run,
    etl,
    intake,
    refresh,
    serving,
    upsert,
)
from tallyhouse.plans.erasure import erase_customers
from tallyhouse.plans.generate import generate_table
from tallyhouse.queries.catalog import get_all_queries
from tallyhouse.session import build_session
from tallyhouse.sources import day_folders, files
from tallyhouse.sources.batches import filter_by_run_date
from tallyhouse.sources.generator import DEFAULT_ROWS, generate_synthetic_transactions
from tallyhouse.sources.parquet import read_table, store_table
from tallyhouse.streaming import corrections, metrics, sessions
from tallyhouse.streaming import intake as stream_intake
from tallyhouse.streaming.runtime import read_stream

CommandResult = dict[str, Any]
Arguments = argparse.Namespace

_STREAMING_JOBS = {
    "enrich": (stream_intake.start_enrichment, schemas.CHANGE_BATCHES),
    "feed": (stream_intake.start_feed_validation, schemas.FEED_MESSAGES),
    "daily-metrics": (metrics.start_daily_metrics, schemas.TRANSACTIONS),
    "hourly-revenue": (metrics.start_hourly_revenue, schemas.TRANSACTIONS),
    "top-products": (metrics.start_top_products, schemas.TRANSACTIONS),
    "sessions": (sessions.start_sessions, schemas.TRANSACTIONS),
}
_RESULT_READERS = {
    "enrich": stream_intake.read_enriched,
    "feed": stream_intake.read_feed_outcomes,
    "daily-metrics": metrics.read_daily_metrics,
    "hourly-revenue": metrics.read_hourly_revenue,
    "top-products": metrics.read_top_products,
    "sessions": sessions.read_sessions,
    "corrections": corrections.read_corrected_totals,
    "merge": lambda spark, root: upsert.TransactionStore(spark, root).read(),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a check finds a problem; a failed job raises."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    settings = dict(setting.split("=", 1) for setting in args.conf)
    outcome = args.run(
        build_session(f"tallyhouse {args.command}", args.master, settings), args
    )
    print(json.dumps(outcome, default=str))
    return 0 if outcome.get("ok", True) else 1


def _generate(spark: SparkSession, args: Arguments) -> CommandResult:
    """Replace a transaction table by synthetic sales."""
    options = {"days": args.days, "seed": args.seed}
    made = generate_table(spark, args.path, args.rows, args.run_time, **options)
    return {"record_count": made.record_count, "approx_size_mb": made.approx_size_mb}


def _etl(spark: SparkSession, args: Arguments) -> CommandResult:
    """Store, and optionally publish, the daily metrics and the extract."""
    paths = (args.source, args.outputs, args.publish_to)
    result = etl.run_etl(
        spark, *paths, args.run_date, repeatable_extract=args.repeatable_extract
    )
    return result._asdict() | {
        "publications": [p._asdict() for p in result.publications]
    }


def _daily_run(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run one day's chain: replace the raw table, run the main job, count and audit."""
    if args.batches:
        batch = filter_by_run_date(
            read_table(spark, args.batches, schemas.CHANGE_BATCHES), args.run_date
        )
    else:
        run_time = dt.datetime.combine(args.run_date, dt.time(), dt.UTC)
        seed = args.run_date.toordinal()
        batch = generate_synthetic_transactions(
            spark, args.synthetic, run_time=run_time, seed=seed
        )
    report = daily_run.run_day(batch, args.warehouse, args.publish_to, args.run_date)
    return report._asdict() | {
        "publications": [publication._asdict() for publication in report.publications],
        "ok": report.etl_status == audit.COMPLETED,
    }


def _daily_report(spark: SparkSession, args: Arguments) -> CommandResult:
    """Print the latest days of the stored daily metrics."""
    path = etl.get_output_paths(args.outputs)[etl.METRICS_DATASET]
    return serving.serve_daily_report(spark, path, args.days, args.min_revenue).response


def _product_report(spark: SparkSession, args: Arguments) -> CommandResult:
    """Print the best products of the stored extract."""
    path = etl.get_output_paths(args.outputs)[etl.EXTRACT_DATASET]
    return serving.serve_product_report(spark, path, args.top_n).response


def _status(spark: SparkSession, args: Arguments) -> CommandResult:
    """Check that both outputs of the main job are there."""
    status = audit.check_output_status(spark, args.outputs)
    return status._asdict() | {"ok": status.etl_status == audit.COMPLETED}


def _audit(spark: SparkSession, args: Arguments) -> CommandResult:
    """Report stored datasets as missing, unreadable, or readable with rows and columns."""
    audits = audit.audit_datasets(spark, {path: path for path in args.paths})
    return {
        "audits": [a._asdict() for a in audits],
        "ok": all(a.readable for a in audits),
    }


def _count(spark: SparkSession, args: Arguments) -> CommandResult:
    """Count the valid sales of a transaction table against the clock."""
    transactions = read_table(spark, args.source, schemas.TRANSACTIONS)
    return capacity.time_valid_sale_count(transactions)._asdict()


def _ingest(spark: SparkSession, args: Arguments) -> CommandResult:
    """Turn raw JSON messages into a transaction table and a quarantine."""
    messages = read_table(spark, args.feed, schemas.FEED_MESSAGES)
    checked = intake.ingest_feed(messages, args.transactions, args.quarantine)
    return dict(checked.groupBy("status").count().collect())


def _load(spark: SparkSession, args: Arguments) -> CommandResult:
    """Append a history and daily batches to folders by day, each exactly once."""
    if args.history:
        history = read_table(spark, args.history, schemas.TRANSACTIONS)
        day_folders.append_load(history, args.store, "history")
    if args.batches:
        day_folders.append_runs(
            read_table(spark, args.batches, schemas.CHANGE_BATCHES), args.store
        )
    return {"loads": day_folders.list_completed_loads(spark, args.store)}


def _compact(spark: SparkSession, args: Arguments) -> CommandResult:
    """Merge the small files in folders by day."""
    days = day_folders.compact(spark, args.store, args.target_mib << 20)
    counts = ["files_before", "files_after"]
    return days.groupBy().sum(*counts).toDF(*counts).fillna(0).first().asDict()


def _erase(spark: SparkSession, args: Arguments) -> CommandResult:
    """Remove listed customer ids from the transactions, the extract and its snapshots."""
    customers = read_table(spark, args.customers)
    changed = erase_customers(
        args.transactions, args.outputs, args.published, customers
    )
    return {"changed_rows": changed}


def _as_of(spark: SparkSession, args: Arguments) -> CommandResult:
    """Store the transaction table as it stood after a run date."""
    history = read_table(spark, args.history, schemas.TRANSACTIONS)
    batches = read_table(spark, args.batches, schemas.CHANGE_BATCHES)
    result = store_table(
        transactions_as_of(history, batches, args.run_date), args.output
    )
    return {"record_count": result.count(), "columns": result.columns}


def _merge(spark: SparkSession, args: Arguments) -> CommandResult:
    """Merge daily batches into the stored transaction table."""
    store = upsert.TransactionStore(spark, args.store)
    if args.history and not store.is_loaded:
        store.load(read_table(spark, args.history, schemas.TRANSACTIONS))
    batches = read_table(spark, args.batches, schemas.CHANGE_BATCHES)
    merged = upsert.merge_runs(store, batches, args.set_aside)
    if args.compact:
        store.compact()
    return {"merged_runs": merged}


def _refresh(spark: SparkSession, args: Arguments) -> CommandResult:
    """Store the daily metrics by day, or replace only some days of such a store."""
    if day_folders.list_completed_loads(spark, args.history):
        history = day_folders.read_day_partitions(spark, args.history)
    else:
        history = read_table(spark, args.history, schemas.TRANSACTIONS)
    if args.changes:
        changes = read_table(spark, args.changes, schemas.CHANGE_BATCHES)
        applied = None
        if args.after_run:
            is_new = changes.run_date > args.after_run
            changes, applied = changes.filter(is_new), changes.filter(~is_new)
        dates, checked = refresh.refresh_changed_days(
            history, changes, args.store, applied
        )
    elif args.days:
        dates, checked = refresh.refresh_days(history, args.store, args.days)
    else:
        refresh.store_metrics_by_day(history, args.store)
        dates = None
        checked = audit.audit_dataset(spark, etl.METRICS_DATASET, args.store)
    recomputed = checked.record_count if dates is None else dates.count()
    return {
        "recomputed_dates": recomputed,
        "audit": checked._asdict(),
        "ok": checked.readable,
    }


def _stream(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a streaming job over the Parquet files that arrive in a folder."""
    start, schema = _STREAMING_JOBS[args.job]
    rows = read_stream(spark, args.source, schema, args.files_per_batch)
    start(rows, args.root, args.every).awaitTermination()
    return {"root": args.root}


def _stream_corrections(spark: SparkSession, args: Arguments) -> CommandResult:
    """Keep the daily totals of a history right while changes arrive in a folder."""
    history = read_table(spark, args.history, schemas.TRANSACTIONS)
    changes = read_stream(
        spark, args.source, schemas.CHANGE_BATCHES, args.files_per_batch
    )
    corrections.start_corrected_totals(
        history, changes, args.root, args.every
    ).awaitTermination()
    return {"root": args.root}


def _export(spark: SparkSession, args: Arguments) -> CommandResult:
    """Store the current result of a stream or a merge as a plain Parquet table."""
    if not files.exists(spark, args.root):
        raise FileNotFoundError(args.root)
    result = store_table(_RESULT_READERS[args.job](spark, args.root), args.output)
    return {"record_count": result.count(), "columns": result.columns}


def _query(spark: SparkSession, args: Arguments) -> CommandResult:
    """Run a ready-made query over a folder of tables and store its result."""
    result = store_table(
        get_all_queries()[args.name](spark, args.data_dir), args.output
    )
    return {"record_count": result.count(), "columns": result.columns}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[..., CommandResult], *paths: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    sub = command(_generate, "path")
    sub.add_argument("--rows", type=int, default=DEFAULT_ROWS)
    sub.add_argument(
        "--days", type=int, default=1, help="spread the sales over this many days"
    )
    sub.add_argument("--run-time", type=dt.datetime.fromisoformat, help="default: now")
    sub.add_argument("--seed", type=int)

    sub = command(_etl, "source", "outputs")
    sub.add_argument("--publish-to", metavar="ROOT")
    sub.add_argument("--run-date", type=dt.date.fromisoformat, help="default: today")
    sub.add_argument("--repeatable-extract", action="store_true")

    sub = command(_daily_run, "warehouse")
    sub.add_argument("run_date", type=dt.date.fromisoformat)
    sub.add_argument("--publish-to", metavar="ROOT")
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--batches", metavar="PATH", help="take this run date's rows from here"
    )
    source.add_argument(
        "--synthetic", type=int, metavar="ROWS", help="generate this many sales"
    )

    sub = command(_daily_report, "outputs")
    sub.add_argument("--days", type=int, default=DEFAULT_DAYS)
    sub.add_argument("--min-revenue", type=float)

    command(_product_report, "outputs").add_argument(
        "--top-n", type=int, default=DEFAULT_TOP_N
    )
    command(_status, "outputs")
    command(_audit).add_argument("paths", nargs="+")
    command(_count, "source")
    command(_ingest, "feed", "transactions", "quarantine")

    sub = command(_load, "store")
    sub.add_argument("--history", metavar="PATH")
    sub.add_argument("--batches", metavar="PATH")

    default_mib = day_folders.TARGET_FILE_BYTES >> 20
    command(_compact, "store").add_argument(
        "--target-mib", type=int, default=default_mib
    )
    command(_erase, "transactions", "outputs", "published", "customers")
    sub = command(_as_of, "history", "batches", "output")
    sub.add_argument("run_date", type=dt.date.fromisoformat)

    sub = command(_merge, "store", "batches", "set_aside")
    sub.add_argument(
        "--history", metavar="PATH", help="load this first if the store is new"
    )
    sub.add_argument(
        "--compact", action="store_true", help="fold all merged versions in"
    )

    sub = command(_refresh, "history", "store")
    sub.add_argument(
        "--after-run", type=dt.date.fromisoformat, help="last run already in store"
    )
    which = sub.add_mutually_exclusive_group()
    which.add_argument(
        "--changes", metavar="PATH", help="replace the days that these touch"
    )
    which.add_argument("--days", nargs="+", metavar="DAY", help="replace these days")

    stream = command(_stream)
    stream.add_argument("job", choices=_STREAMING_JOBS)
    for sub in (stream, command(_stream_corrections, "history")):
        sub.add_argument("source")
        sub.add_argument("root")
        sub.add_argument(
            "--every", metavar="INTERVAL", help="default: stop once caught up"
        )
        sub.add_argument("--files-per-batch", type=int)

    sub = command(_export)
    sub.add_argument("job", choices=_RESULT_READERS)
    sub.add_argument("root")
    sub.add_argument("output")

    sub = command(_query)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    sub.add_argument("data_dir")
    sub.add_argument("output")
    return parser
