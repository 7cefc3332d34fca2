-- select
SELECT p.store_code, min_by(m.store_name, m.store_no) AS store_name,
       max(c.source_code) FILTER (c.source_system = 'STORE') AS store_system_code,
       max(c.source_code) FILTER (c.source_system = 'SUPPLY') AS supply_code,
       max(c.source_code) FILTER (c.source_system = 'ONLINE') AS online_code
  FROM store_code_map p
  JOIN store_master m ON m.store_no = p.source_code
  JOIN store_code_map c ON c.store_code = p.store_code
 WHERE p.source_system = 'STORE'
 GROUP BY p.store_code
