-- Long-format profile of the raw reviews.
SELECT NULL AS column_name, 'rows' AS metric, NULL AS item, CAST(count(*) AS DOUBLE) AS value FROM shop_reviews
UNION ALL SELECT NULL, 'columns', NULL, 7.0
UNION ALL SELECT NULL, 'duplicate_rows', NULL, CAST((SELECT count(*) FROM shop_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_reviews)) AS DOUBLE)
UNION ALL SELECT column_name, 'nulls', NULL, CAST((SELECT count(*) FROM shop_reviews) - value AS DOUBLE) FROM (
    UNPIVOT (SELECT count(review_id) AS review_id, count(order_id) AS order_id, count(review_score) AS review_score,
                    count(review_comment_title) AS review_comment_title, count(review_comment_message) AS review_comment_message,
                    count(review_creation_date) AS review_creation_date, count(review_answer_timestamp) AS review_answer_timestamp
             FROM shop_reviews)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
UNION ALL SELECT 'review_score', 'frequency', CAST(review_score AS VARCHAR), CAST(count(*) AS DOUBLE) FROM shop_reviews
    WHERE review_score IS NOT NULL GROUP BY review_score
