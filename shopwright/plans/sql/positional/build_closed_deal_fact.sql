-- Deals numbered by file position, four columns kept, incomplete rows dropped.
SELECT position AS closed_id, mql_id, seller_id, strptime(won_date, '%Y-%m-%d %H:%M:%S') AS won_date, business_segment
FROM shop_closed_deals
WHERE mql_id IS NOT NULL AND seller_id IS NOT NULL AND won_date IS NOT NULL AND business_segment IS NOT NULL
