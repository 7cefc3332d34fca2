WITH sold AS (
  SELECT business_date, product_code, if(event_type = 'store_sale', store_code, pickup_store_code) AS store_code,
         if(event_type = 'store_sale', 'in-store', 'online') AS channel, if(event_type = 'cancellation', -units, units) AS units
    FROM ledger WHERE event_type IN ('store_sale', 'reservation', 'cancellation')),
stores AS (
  SELECT store_code, min_by(store_name, store_no) AS store_name
    FROM store_code_map JOIN store_master ON store_no = source_code WHERE source_system = 'STORE' GROUP BY store_code)
SELECT business_date AS full_date, dayname(business_date) AS day_name, isodow(business_date) > 5 AS is_weekend, store_name, channel, category,
       sum(units)::BIGINT AS units_sold, sum(units * shelf_price)::DECIMAL(31,2) AS sales_value_at_current_price
  FROM sold JOIN stores USING (store_code) JOIN shelf_products ON item_no = product_code
 GROUP BY business_date, store_code, store_name, channel, category
