-- Item revenue of acquired sellers per business segment and lead type, once per deal.
SELECT d.business_segment, d.lead_type, count(DISTINCT d.mql_id) AS deals, count(*) AS items, sum(i.price) AS revenue
FROM shop_closed_deals d JOIN shop_order_items i ON i.seller_id = d.seller_id
GROUP BY d.business_segment, d.lead_type
