-- select
SELECT s.item_no, s.description, s.category, s.shelf_price, w.title AS web_title, w.web_price,
       w.item_no IS NOT NULL AS sold_online,
       s.item_no IN (SELECT item_no FROM item_allow_list) AS on_product_list
  FROM shelf_products s
  LEFT JOIN web_catalogue w ON w.item_no = s.item_no
