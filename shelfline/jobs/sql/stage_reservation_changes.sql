steps AS (
  SELECT *, unnest([
           {step: 'held', place: store_no, moment: reserved_at, reached: true},
           {step: 'in_transit', place: store_no, moment: dispatched_at, reached: dispatched_at IS NOT NULL},
           {step: 'arrived', place: pickup_store_no, moment: arrived_at, reached: arrived_at IS NOT NULL},
           {step: 'collected', place: pickup_store_no, moment: closed_at, reached: status = 'collected'},
           {step: 'cancelled', place: if(arrived_at IS NULL, store_no, pickup_store_no), moment: closed_at, reached: status = 'cancelled'}]) AS s
    FROM reservations)
-- select
SELECT 'STORE:order ' || web_order_ref || ' line ' || web_line_no || ' ' || s.step AS source_ref, reservation_no, s.step AS change_type,
       s.place AS store_no, pickup_store_no, item_no, quantity, web_order_ref, s.moment AS changed_at
  FROM steps WHERE s.reached
