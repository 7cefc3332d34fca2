dockets AS (
  SELECT delivery_no, min(supplier_id) AS supplier_id,
         coalesce(min(supplier_order_no), 'PO-' || (9000 + delivery_no)) AS order_no
    FROM delivery_lines GROUP BY delivery_no),
accepted AS (
  SELECT min(delivery_no) AS delivery_no FROM dockets GROUP BY supplier_id, order_no),
lines AS (
  SELECT delivery_no, line_no, min_by({i: item_no, p: location_code, u: cartons::BIGINT * units_per_carton, ok: cartons > 0 AND units_per_carton > 0}, received_at) AS r
    FROM delivery_lines SEMI JOIN accepted USING (delivery_no) GROUP BY delivery_no, line_no),
tills AS (
  SELECT store_code, min(source_code) AS store_no FROM store_code_map WHERE source_system = 'STORE' GROUP BY store_code),
places AS (
  SELECT DISTINCT source_code, store_no FROM store_code_map JOIN tills USING (store_code) WHERE source_system = 'SUPPLY'),
moves AS (
  SELECT store_no, item_no, in_store_quantity::BIGINT AS q, reserved_quantity::BIGINT AS r FROM shelf_stock
   UNION ALL
  SELECT p.store_no, l.r.i, l.r.u, 0 FROM lines l JOIN places p ON p.source_code = l.r.p WHERE l.r.ok)
-- select
SELECT store_no, item_no, sum(q)::BIGINT AS in_store_quantity, sum(r)::BIGINT AS reserved_quantity FROM moves GROUP BY ALL
