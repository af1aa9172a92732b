-- Reviews numbered by file position with the raw id kept and the creation date narrowed.
SELECT position AS review_id, review_id AS source_review_id, order_id, review_score,
       CAST(strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') AS DATE) AS review_creation_date
FROM shop_reviews
