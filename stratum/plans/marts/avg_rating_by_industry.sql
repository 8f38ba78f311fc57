-- Mean rating and review count by the company's industry at review time.
-- Reviews are pre-aggregated per company version before the join, so the
-- join sees one row per version however skewed the reviews are.  The mean is
-- rounded half up to two decimals with exact integer arithmetic.
SELECT
    industry,
    CAST(((200 * rating_sum + review_count) DIV (2 * review_count)) / 100D AS DOUBLE) AS avg_rating,
    review_count
FROM (
    SELECT dc.industry, SUM(v.rating_sum) AS rating_sum, SUM(v.review_count) AS review_count
    FROM (
        SELECT company_key, SUM(CAST(rating AS BIGINT)) AS rating_sum, COUNT(*) AS review_count
        FROM fact_review
        GROUP BY company_key
    ) AS v
    JOIN dim_company AS dc ON v.company_key = dc.company_key
    GROUP BY dc.industry
) AS per_industry
ORDER BY avg_rating DESC, review_count DESC, industry
