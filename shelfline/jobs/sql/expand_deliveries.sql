dockets AS (
  SELECT delivery_no, min(supplier_id) AS supplier_id,
         coalesce(min(supplier_order_no), 'PO-' || (9000 + delivery_no)) AS order_no
    FROM delivery_lines GROUP BY delivery_no),
judged AS (
  SELECT *, delivery_no > min(delivery_no) OVER (PARTITION BY supplier_id, order_no) AS refused FROM dockets),
lines AS (
  SELECT delivery_no, line_no, min_by({i: item_no, c: cartons}, received_at) AS r
    FROM delivery_lines GROUP BY ALL)
-- select
SELECT l.delivery_no, l.line_no, j.supplier_id, j.order_no AS supplier_order_no, l.r.i AS item_no, l.r.c AS cartons,
       NULL::VARCHAR AS refusal_reason
  FROM lines l JOIN judged j ON j.delivery_no = l.delivery_no AND NOT j.refused
 UNION ALL
SELECT delivery_no, NULL, supplier_id, order_no, NULL, NULL, 'duplicate supplier order ' || supplier_id || ' ' || order_no
  FROM judged WHERE refused
