WITH a AS (
    SELECT count(*) AS rows_n, count(ErrorCode) AS errors, count(DISTINCT Location_ID) AS assets FROM service_reports
)
SELECT assets::BIGINT AS assets,
       CASE WHEN assets > 0 THEN rows_n / assets END AS reports_per_asset,
       CASE WHEN assets > 0 AND errors > 0 THEN errors / assets END AS errors_per_asset
FROM a
