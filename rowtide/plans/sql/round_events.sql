-- Events of the current round in the feed and in each consumer's ledger.
-- DuckDB over views named like the tables; a test compares the job with it.
SELECT (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1) AS baseline_version,
  (SELECT count(*) FROM order_changes WHERE _commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1)) AS source_round_events,
  (SELECT count(*) FROM order_changes WHERE _commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1) AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'enriched_orders')) AS a_round_events,
  (SELECT count(*) FROM order_changes WHERE _commit_version > (SELECT baseline_version FROM round_markers ORDER BY reset_at DESC, marker_id DESC LIMIT 1) AND _commit_version <= (SELECT max(end_version) FROM consumer_batches WHERE consumer = 'order_lines')) AS b_round_events
