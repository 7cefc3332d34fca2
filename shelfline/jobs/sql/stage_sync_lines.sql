-- select
SELECT DISTINCT 'ONLINE:sync ' || sync_no || ' item ' || item_no AS source_ref, sync_no, run_at, item_no, before_qty,
       after_qty
  FROM website_sync_lines WHERE status = 'done'
