-- select
SELECT item_no, sum(in_store_quantity)::BIGINT AS total_in_store
  FROM (SELECT DISTINCT store_no, item_no, in_store_quantity FROM shelf_stock) GROUP BY item_no
