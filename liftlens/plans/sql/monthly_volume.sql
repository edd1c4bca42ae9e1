SELECT 'CreatedAt' AS "column", CAST(date_trunc('month', CreatedAt) AS DATE) AS month, count(*)::BIGINT AS n FROM service_reports WHERE CreatedAt IS NOT NULL GROUP BY 2
UNION ALL
SELECT 'UpdatedAt', CAST(date_trunc('month', UpdatedAt) AS DATE), count(*)::BIGINT FROM service_reports WHERE UpdatedAt IS NOT NULL GROUP BY 2
