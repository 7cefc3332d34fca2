WITH runs AS (
  SELECT sync_no, min(run_at) AS run_at FROM website_sync_lines WHERE status = 'done' GROUP BY sync_no),
windows AS (
  SELECT *, lag(run_at) OVER (ORDER BY run_at, sync_no) AS since FROM runs),
touched AS (
  SELECT DISTINCT w.sync_no, w.since, w.run_at, l.store_code, l.product_code
    FROM windows w JOIN ledger l ON l.arrival_ts <= w.run_at AND (w.since IS NULL OR l.arrival_ts > w.since)),
sums AS (
  SELECT t.sync_no, t.store_code, t.product_code,
         coalesce(sum(l.quantity_change) FILTER (l.arrival_ts <= t.since), 0)::BIGINT AS q0, sum(l.quantity_change)::BIGINT AS q1,
         coalesce(sum(l.reserved_change) FILTER (l.arrival_ts <= t.since), 0)::BIGINT AS r0, sum(l.reserved_change)::BIGINT AS r1
    FROM touched t JOIN ledger l ON l.store_code = t.store_code AND l.product_code = t.product_code AND l.arrival_ts <= t.run_at
   GROUP BY ALL)
SELECT sync_no, store_code, product_code, 'in_store' AS measure, q0 AS before_qty, q1 AS after_qty, q0 <> q1 AS changed FROM sums
 UNION ALL
SELECT sync_no, store_code, product_code, 'reserved', r0, r1, r0 <> r1 FROM sums WHERE r0 <> 0 OR r1 <> 0
