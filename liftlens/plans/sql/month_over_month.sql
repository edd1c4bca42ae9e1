WITH monthly AS (
    SELECT CAST(date_trunc('month', CreatedAt) AS DATE) AS month, count(*)::BIGINT AS n
    FROM service_reports WHERE CreatedAt IS NOT NULL GROUP BY 1
),
ranked AS (SELECT month, n, row_number() OVER (ORDER BY month DESC) AS rk FROM monthly)
SELECT l.month AS last_month, l.n AS last_count, p.month AS previous_month,
       (l.n - p.n)::BIGINT AS difference,
       CASE WHEN p.month IS NOT NULL THEN
           (CASE WHEN l.n - p.n >= 0 THEN '+' ELSE '' END) || CAST(l.n - p.n AS VARCHAR) || ' vs ' || strftime(p.month, '%b %Y')
       END AS change_text
FROM (SELECT * FROM ranked WHERE rk = 1) l LEFT JOIN (SELECT * FROM ranked WHERE rk = 2) p ON true
