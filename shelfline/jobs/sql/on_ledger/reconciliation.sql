WITH booked AS (
  SELECT store_code, product_code, sum(quantity_change)::BIGINT AS q, sum(reserved_change)::BIGINT AS r FROM ledger GROUP BY ALL),
source AS (
  SELECT s.*, m.store_code, if(s.item_no IN (SELECT item_no FROM item_allow_list), s.item_no, NULL) AS product_code
    FROM shelf_stock s
    LEFT JOIN store_code_map m ON m.source_system = 'STORE' AND m.source_code = s.store_no)
SELECT s.store_no, s.item_no, s.store_code, s.product_code, s.in_store_quantity AS source_in_store, b.q AS warehouse_in_store,
       s.reserved_quantity AS source_reserved, b.r AS warehouse_reserved,
       CASE WHEN s.product_code IS NULL THEN 'unknown item' WHEN s.store_code IS NULL THEN 'unmapped store'
            WHEN s.in_store_quantity <> coalesce(b.q, 0) OR s.reserved_quantity <> coalesce(b.r, 0) THEN 'quantity differs'
            ELSE 'match' END AS status
  FROM source s LEFT JOIN booked b ON b.store_code = s.store_code AND b.product_code = s.product_code
