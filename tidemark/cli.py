"""Command-line interface for scheduled and manual runs.

Exit codes: 0 on success, 1 if a table or source failed, 2 for invalid arguments or configuration.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.config import Deployment, load_deployment
from tidemark.errors import ConfigError, ScopeError, SyncError
from tidemark.model import (
    TABLE_ID_COLUMNS,
    Run,
    TableId,
    TablePlan,
    manual_run_id,
    utc_now,
)
from tidemark.monitoring import anomalies, errors, outages, reports
from tidemark.operators.reconcile import find_row_differences
from tidemark.plans.audits import broken_marks
from tidemark.plans.scope import Scope
from tidemark.store import Ledger, Table
from tidemark.sync.changes import backfill_columns, repair_target
from tidemark.sync.run import plan_run, sync_sources
from tidemark.sync.schedule import sync_with_retries

log = logging.getLogger(__name__)

REPORTS: dict[str, Callable[[Ledger], DataFrame]] = {
    "state": lambda ledger: reports.build_state_report(ledger.state()),
    "runs": lambda ledger: reports.get_recent_runs(ledger.runs()),
    "freshness": lambda ledger: reports.compute_table_freshness(
        ledger.runs(), utc_now()
    ),
    "errors": lambda ledger: errors.summarize_errors(ledger.runs()),
    "outages": lambda ledger: outages.find_failure_streaks(ledger.runs()),
    "anomalies": lambda ledger: anomalies.detect_volume_anomalies(ledger.runs()),
    "marks": lambda ledger: broken_marks(ledger.state()),
}


def main(argv: Sequence[str] | None = None) -> int:
    request = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tidemark").setLevel(logging.INFO)
    spark = SparkSession.builder.appName("tidemark").getOrCreate()
    try:
        return request.command(load_deployment(spark, request.config), request)
    except (ConfigError, ScopeError) as error:
        log.error("%s", error)
        return 2
    except SyncError as error:
        log.error("%s", error)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tidemark", description="Keep central copies current."
    )
    parser.add_argument(
        "--config", default="tidemark.toml", help="the deployment's settings"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="how many result rows to print"
    )
    parser.add_argument(
        "--output", help="a new folder for the whole result, instead of printing"
    )
    subparsers = parser.add_subparsers(required=True)

    scope_args = argparse.ArgumentParser(add_help=False)
    scope_args.add_argument("--source", help="one source, by its alias in any case")
    scope_args.add_argument(
        "--all", action="store_true", help="every configured source"
    )
    scope_args.add_argument("--schema", help="only this schema, in its exact case")

    sync = subparsers.add_parser(
        "sync", parents=[scope_args], help="bring the copies up to date"
    )
    sync.add_argument(
        "--run-id", default=manual_run_id(), help="the id to log attempts under"
    )
    sync.set_defaults(command=_run_sync)
    scheduled = subparsers.add_parser(
        "scheduled", help="sync all sources side by side, with retries"
    )
    scheduled.add_argument(
        "--run-id", default=manual_run_id(), help="the id to log attempts under"
    )
    scheduled.add_argument(
        "--retries", type=int, default=1, help="further tries of a failed source"
    )
    scheduled.add_argument(
        "--pause", type=float, default=5, help="minutes to wait before a retry"
    )
    scheduled.set_defaults(command=_run_scheduled)
    compact = subparsers.add_parser(
        "compact-log", help="merge the log's files, while no sync runs"
    )
    compact.set_defaults(command=_run_compact_log)
    plan = subparsers.add_parser(
        "plan", parents=[scope_args], help="show what a sync would do"
    )
    plan.set_defaults(command=_run_plan)
    report = subparsers.add_parser("report", help="show saved progress or history")
    report.add_argument("name", choices=REPORTS)
    report.set_defaults(command=_report)

    table_args = argparse.ArgumentParser(add_help=False)
    for arg_name in ("source", "schema", "table"):
        table_args.add_argument(arg_name)
    compare = subparsers.add_parser(
        "compare", parents=[table_args], help="list a copy's wrong rows"
    )
    compare.set_defaults(command=_run_compare)
    repair = subparsers.add_parser(
        "repair", parents=[table_args], help="correct a copy's wrong rows"
    )
    repair.set_defaults(command=_run_repair)
    backfill = subparsers.add_parser(
        "backfill", parents=[table_args], help="fill columns in all rows"
    )
    backfill.add_argument("columns", nargs="+")
    backfill.set_defaults(command=_run_backfill)
    return parser


def _build_scope(request: argparse.Namespace) -> Scope:
    return Scope(request.source, request.schema, request.all)


def _output_result(df: DataFrame, request: argparse.Namespace) -> None:
    if request.output:
        df.write.parquet(request.output)
    else:
        df.show(request.rows, truncate=False)


def _run_sync(deployment: Deployment, request: argparse.Namespace) -> int:
    run = Run(request.run_id)
    result = sync_sources(
        deployment.store,
        deployment.sources,
        _build_scope(request),
        deployment.settings,
        run,
    )
    _output_result(result.summary(deployment.store.spark), request)
    return result.exit_code


def _run_scheduled(deployment: Deployment, request: argparse.Namespace) -> int:
    run_args = Run(request.run_id), request.retries, timedelta(minutes=request.pause)
    results = list(
        sync_with_retries(
            deployment.store, deployment.sources, deployment.settings, *run_args
        )
    )
    summaries = (
        result.summary(deployment.store.spark).withColumn("attempt", F.lit(attempt))
        for attempt, result in enumerate(results, 1)
    )
    _output_result(reduce(DataFrame.union, summaries), request)
    return results[-1].exit_code


def _run_compact_log(deployment: Deployment, _: argparse.Namespace) -> int:
    if deployment.store.ledger.log_table.exists():
        deployment.store.ledger.log_table.compact()
    return 0


def _run_plan(deployment: Deployment, request: argparse.Namespace) -> int:
    plan = plan_run(
        deployment.store, deployment.sources, _build_scope(request), deployment.settings
    )
    _output_result(plan.tables.orderBy(TABLE_ID_COLUMNS), request)
    return int(bool(plan.unreachable))


def _report(deployment: Deployment, request: argparse.Namespace) -> int:
    _output_result(REPORTS[request.name](deployment.store.ledger), request)
    return 0


def _run_compare(deployment: Deployment, request: argparse.Namespace) -> int:
    plan, source_df, target = _resolve_keyed_table(deployment, request)
    _output_result(
        find_row_differences(target.prepare(source_df), target.read(), plan.key),
        request,
    )
    return 0


def _run_repair(deployment: Deployment, request: argparse.Namespace) -> int:
    plan, source_df, target = _resolve_keyed_table(deployment, request)
    log.info(
        "%s repaired: %s",
        plan.table,
        repair_target(target, source_df, plan.key, plan.table, utc_now()),
    )
    return 0


def _run_backfill(deployment: Deployment, request: argparse.Namespace) -> int:
    plan, source_df, target = _resolve_keyed_table(deployment, request)
    backfill_columns(target, source_df, plan.key, request.columns)
    return 0


def _resolve_keyed_table(
    deployment: Deployment, request: argparse.Namespace
) -> tuple[TablePlan, DataFrame, Table]:
    """Return the requested table's plan (with its merge key), source DataFrame and target table."""
    scope = Scope(request.source, request.schema)
    table_id = TableId(scope.alias, request.schema, request.table)
    run_plan = plan_run(
        deployment.store, deployment.sources, scope, deployment.settings
    )
    if run_plan.unreachable:
        raise SyncError(f"source {scope.alias} cannot be reached")
    plan_row = run_plan.tables.where(table_id.matches()).first()
    target = deployment.store.copy_of(table_id)
    if plan_row is None or not plan_row.key_columns or not target.exists():
        raise ScopeError(f"{table_id} is not a synced table with a key")
    plan = TablePlan(table_id, plan_row.key_columns)
    return plan, run_plan.sources[scope.alias].read(plan), target
