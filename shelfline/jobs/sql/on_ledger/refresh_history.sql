WITH lines AS (
  SELECT DISTINCT * FROM website_sync_lines WHERE status = 'done'),
runs AS (
  SELECT sync_no, min(run_at) AS run_at, min(triggered_by) AS triggered_by FROM lines GROUP BY sync_no),
windows AS (
  SELECT *, lag(run_at) OVER (ORDER BY run_at, sync_no) AS since FROM runs),
changed AS (
  SELECT sync_no, before_qty - after_qty AS gap FROM lines
   WHERE before_qty <> after_qty AND item_no IN (SELECT item_no FROM item_allow_list SEMI JOIN shelf_products USING (item_no)))
SELECT w.sync_no, w.run_at, w.triggered_by, floor(epoch(w.run_at) - epoch(w.since))::BIGINT AS seconds_since_previous,
       (SELECT count(*) FROM ledger l WHERE l.arrival_ts <= w.run_at AND (w.since IS NULL OR l.arrival_ts > w.since)) AS stock_events_since_previous,
       count(c.gap) AS website_numbers_corrected, count(*) FILTER (c.gap > 0) AS products_too_high, count(*) FILTER (c.gap < 0) AS products_too_low,
       coalesce(sum(c.gap) FILTER (c.gap > 0), 0)::BIGINT AS units_overstated, coalesce(-sum(c.gap) FILTER (c.gap < 0), 0)::BIGINT AS units_understated
  FROM windows w LEFT JOIN changed c ON c.sync_no = w.sync_no
 GROUP BY w.sync_no, w.run_at, w.triggered_by, w.since
