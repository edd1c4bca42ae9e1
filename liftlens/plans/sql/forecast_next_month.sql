WITH monthly AS (
    SELECT CAST(date_trunc('month', CreatedAt) AS DATE) AS month, count(*)::DOUBLE AS y
    FROM service_reports WHERE CreatedAt IS NOT NULL GROUP BY 1
),
indexed AS (SELECT month, y, (row_number() OVER (ORDER BY month) - 1)::DOUBLE AS x FROM monthly),
fit AS (SELECT count(*) AS k, max(month) AS last_month, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM indexed)
SELECT CAST(last_month + INTERVAL 1 MONTH AS DATE) AS month,
       CASE WHEN k >= 3 THEN greatest(0, round_even(a + b * k, 0))::BIGINT END AS forecast
FROM fit WHERE k >= 1
