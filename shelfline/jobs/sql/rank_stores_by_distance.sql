distances AS (
  SELECT p.postcode, s.store_no,
         round(2 * 6371 * asin(sqrt(pow(sin(radians(s.latitude::DOUBLE - p.latitude::DOUBLE) / 2), 2)
               + cos(radians(p.latitude::DOUBLE)) * cos(radians(s.latitude::DOUBLE))
               * pow(sin(radians(s.longitude::DOUBLE - p.longitude::DOUBLE) / 2), 2))), 2)::DECIMAL(10,2) AS distance_km
    FROM postcode_areas p CROSS JOIN store_master s)
-- select
SELECT postcode, store_no, distance_km, (row_number() OVER (PARTITION BY postcode ORDER BY distance_km, store_no))::INTEGER AS rank
  FROM distances
