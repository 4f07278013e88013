"""Named jobs over a folder of tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``.  ``JOBS`` lists
them by name for the command line (``python -m rowtide``) and for tests;
``result_sql(name)`` returns the DuckDB SQL that states a job's result,
for jobs whose result SQL can state.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans import console, consumers, delivery, erasure, feed, history, requests, retention, targets

Job = Callable[[SparkSession, str], DataFrame]

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")

JOBS: dict[str, Job] = {
    # Change views and feed reads.
    "drop_preimages": feed.drop_preimages,
    "enrich_with_tax": feed.enrich_with_tax,
    "fan_out_changes": feed.fan_out_changes,
    "split_line_amount": feed.split_line_amount,
    "changes_since": feed.changes_since,
    "latest_version": feed.latest_version,
    "expire_changes": feed.expire_changes,
    "compact_change_feed": retention.compact_change_feed,
    "recover_expired_consumers": retention.recover_expired_consumers,
    "snapshot_as_inserts": feed.snapshot_as_inserts,
    "ensure_table": feed.ensure_table,
    "dedupe_change_feed": feed.dedupe_change_feed,
    "cluster_feed_by_version": feed.cluster_feed_by_version,
    "validate_change_feed": feed.validate_change_feed,
    # History.
    "commit_log": history.commit_log,
    "update_diffs": history.update_diffs,
    "key_history": history.key_history,
    "daily_change_activity": history.daily_change_activity,
    "daily_changed_keys_estimate": history.daily_changed_keys_estimate,
    "most_changed_orders": history.most_changed_orders,
    "round_changed_keys": history.round_changed_keys,
    "round_history": history.round_history,
    "changed_orders_by_round_span": history.changed_orders_by_round_span,
    "version_as_of_time": history.version_as_of_time,
    "adjustment_totals": history.adjustment_totals,
    # Console.
    "table_counts": console.table_counts,
    "round_events": console.round_events,
    "consumer_lag": console.consumer_lag,
    "consumer_expiry_risk": console.consumer_expiry_risk,
    "consumer_freshness": console.consumer_freshness,
    "batch_range_gaps": console.batch_range_gaps,
    "consumer_run_log": console.consumer_run_log,
    "ledger_summary": console.ledger_summary,
    "recent_commits": console.recent_commits,
    "focus_keys": console.focus_keys,
    "trace_keys": console.trace_keys,
    "presence_status": console.presence_status,
    "order_focused_first": console.order_focused_first,
    "child_counts": console.child_counts,
    "reconcile_target_with_source": console.reconcile_target_with_source,
    "reconcile_lines_with_source": console.reconcile_lines_with_source,
    "check_propagation": console.check_propagation,
    "state_report": console.state_report,
    "pending_changes_by_type": console.pending_changes_by_type,
    "delete_propagation": console.delete_propagation,
    "batch_commit_latency": console.batch_commit_latency,
    "overdue_events": delivery.overdue_events,
    "orphan_lines": targets.orphan_lines,
    "repair_line_target": targets.repair_line_target,
    "find_line_damage": targets.find_line_damage,
    "target_history": targets.target_history,
    "relay_target_changes": targets.relay_target_changes,
    "apply_requested_changes": requests.apply_requested_changes,
    "erase_deleted_orders": erasure.erase_deleted_orders,
    # Streaming consumers.
    "read_change_stream": consumers.read_change_stream,
    "append_ledger": consumers.append_ledger,
    "stream_change_counts": consumers.stream_change_counts,
    "sync_orders_enriched": consumers.sync_orders_enriched,
    "sync_order_lines": consumers.sync_order_lines,
    "sync_order_history": consumers.sync_order_history,
    "sync_region_totals": consumers.sync_region_totals,
    "sync_varying_lines": consumers.sync_varying_lines,
    "inspect_consumer_state": consumers.inspect_consumer_state,
    "backfill_new_consumer": consumers.backfill_new_consumer,
    "catch_up_consumers": consumers.catch_up_consumers,
    "restore_and_catch_up": consumers.restore_and_catch_up,
    "merge_changes": consumers.merge_changes_along_batches,
    "rebuild_target_from_ledger": consumers.rebuild_target_from_ledger,
}


def result_sql(name: str) -> str | None:
    """DuckDB SQL stating a job's result over views named like the tables, if any."""
    path = os.path.join(SQL_DIR, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path) as fh:
        return fh.read()


def jobs_with_sql() -> list[str]:
    """Names of jobs that have result SQL."""
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))
