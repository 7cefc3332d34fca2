WITH sold AS (
  SELECT product_code, event_type = 'store_sale' AS in_store, if(event_type = 'cancellation', -units, units) AS units
    FROM ledger WHERE event_type IN ('store_sale', 'reservation', 'cancellation') AND business_date > DATE '2026-10-25'),
products AS (
  SELECT product_code, sum(units)::BIGINT AS units, coalesce(sum(units) FILTER (in_store), 0)::BIGINT AS in_store_units,
         coalesce(sum(units) FILTER (NOT in_store), 0)::BIGINT AS online_units, (sum(units * shelf_price))::DECIMAL(31,2) AS value
    FROM sold JOIN shelf_products ON item_no = product_code GROUP BY product_code),
stores AS (
  SELECT DISTINCT store_code FROM store_code_map JOIN store_master ON store_no = source_code WHERE source_system = 'STORE'),
shelves AS (
  SELECT store_code, product_code, sum(quantity_change) AS q FROM ledger GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY units DESC, value DESC, product_code))::INTEGER AS rank, product_code, units, in_store_units, online_units, value,
       (SELECT count(*) FROM stores s LEFT JOIN shelves h ON h.store_code = s.store_code AND h.product_code = p.product_code WHERE coalesce(h.q, 0) = 0) AS empty_stores
  FROM products p WHERE units > 0 ORDER BY rank LIMIT 8
