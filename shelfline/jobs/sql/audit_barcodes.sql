-- select
SELECT item_no, barcode,
       coalesce(regexp_full_match(barcode, '[0-9]{13}')
                AND (10 - (list_sum([substr(barcode, i, 1)::INTEGER * CASE WHEN i % 2 = 1 THEN 1 ELSE 3 END
                                      FOR i IN range(1, 13)]) % 10)) % 10 = substr(barcode, 13, 1)::INTEGER,
                false) AS valid_ean13,
       count(*) OVER (PARTITION BY barcode)::BIGINT AS duplicate_count
  FROM shelf_products
