WITH comments AS (
    SELECT row_number() OVER () AS id, review_score <= 2 AS low, regexp_extract_all(review_comment_message, '\p{L}+') AS words
    FROM (SELECT DISTINCT * FROM shop_reviews) WHERE review_score IN (1, 2, 4, 5)),
kept AS (SELECT * FROM comments WHERE len(words) > 0),
held AS (SELECT DISTINCT id, low, lower(unnest(words)) AS word FROM kept),
totals AS (SELECT count(*) FILTER (low) AS low_all, count(*) FILTER (NOT low) AS high_all FROM kept),
counts AS (SELECT word, count(*) FILTER (low) AS low_reviews, count(*) FILTER (NOT low) AS high_reviews FROM held GROUP BY 1)
SELECT word, low_reviews, high_reviews,
       (low_reviews / nullif(low_all, 0)) / nullif(high_reviews / nullif(high_all, 0), 0) AS ratio
FROM counts, totals
