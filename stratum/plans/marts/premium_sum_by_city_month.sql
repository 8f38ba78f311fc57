-- Premium total and policy count by the company's city at policy start, per
-- calendar year and month; every status counts.  Sums are exact decimals,
-- rounded half up to two places once.  Policies are pre-aggregated per
-- (company version, day) before joining the dimensions.
SELECT
    dc.city,
    dd.year,
    dd.month,
    -- Beyond what exact sums can hold, the total is a sum of doubles.
    CASE WHEN SUM(v.rough_sum) < 1e25 THEN CAST(ROUND(try_sum(v.premium_sum), 2) AS DOUBLE)
         ELSE SUM(v.rough_sum) END AS premium_sum,
    SUM(v.policy_count) AS policy_count
FROM (
    SELECT company_key, date_key,
           try_sum(TRY_CAST(premium_amount AS DECIMAL(38, 12))) AS premium_sum,
           SUM(premium_amount) AS rough_sum,
           COUNT(*) AS policy_count
    FROM fact_policy_premium
    GROUP BY company_key, date_key
) AS v
JOIN dim_company AS dc ON v.company_key = dc.company_key
JOIN dim_date AS dd ON v.date_key = dd.date_key
GROUP BY dc.city, dd.year, dd.month
ORDER BY dd.year, dd.month, premium_sum DESC, dc.city
