WITH monthly AS (
    SELECT CAST(date_trunc('month', CreatedAt) AS DATE) AS month, count(*)::BIGINT AS n
    FROM service_reports WHERE CreatedAt IS NOT NULL GROUP BY 1
),
indexed AS (SELECT month, n::DOUBLE AS y, (row_number() OVER (ORDER BY month) - 1)::DOUBLE AS x FROM monthly),
fit AS (SELECT count(*) AS k, max(month) AS last_month, regr_slope(y, x) AS b, regr_intercept(y, x) AS a FROM indexed),
fc AS (
    SELECT last_month, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS month, greatest(0, round_even(a + b * k, 0))::BIGINT AS forecast
    FROM fit WHERE k >= 3
)
SELECT month, 'actual' AS series, n FROM monthly
UNION ALL
SELECT m.month, 'forecast', m.n FROM monthly m JOIN fc ON m.month = fc.last_month
UNION ALL
SELECT month, 'forecast', forecast FROM fc
