-- The 20 best-rated companies over the 91 days ending on the latest review
-- date (both ends included), among (company_id, name) groups with at least
-- five recent reviews.  Groups follow the version's name, so a renamed
-- company splits while city or industry changes merge.  Ties at the cut are
-- settled by company_id, then company_name.
WITH recent AS (
    SELECT fr.company_key, SUM(CAST(fr.rating AS BIGINT)) AS rating_sum, COUNT(*) AS review_count
    FROM fact_review AS fr
    JOIN dim_date AS dd ON fr.date_key = dd.date_key
    WHERE dd.date >= (
        SELECT date_sub(MAX(d.date), 90)
        FROM fact_review AS f
        JOIN dim_date AS d ON f.date_key = d.date_key
    )
    GROUP BY fr.company_key
),
grouped AS (
    SELECT dc.company_id, dc.name AS company_name,
           SUM(r.rating_sum) AS rating_sum, SUM(r.review_count) AS review_count_90d
    FROM recent AS r
    JOIN dim_company AS dc ON r.company_key = dc.company_key
    GROUP BY dc.company_id, dc.name
    HAVING SUM(r.review_count) >= 5
)
SELECT
    company_id,
    company_name,
    CAST(((200 * rating_sum + review_count_90d) DIV (2 * review_count_90d)) / 100D AS DOUBLE) AS avg_rating_90d,
    review_count_90d
FROM grouped
ORDER BY avg_rating_90d DESC, review_count_90d DESC, company_id, company_name
LIMIT 20
