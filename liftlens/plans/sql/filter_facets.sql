WITH sc AS (
    SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS c,
           regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
           regexp_replace(label, '^\s+|\s+$', '', 'g') AS l,
           line_no
    FROM status_codes
),
status_map AS (
    SELECT CAST(regexp_extract(c, '^[+-]?[0-9]+') AS BIGINT) AS code,
           arg_max(k, line_no) AS key,
           arg_max(l, line_no) AS label
    FROM sc
    WHERE c <> '' AND k <> '' AND l <> '' AND regexp_full_match(c, '[+-]?[0-9]+(\.0*)?')
    GROUP BY 1
),
labelled AS (
    SELECT r.*,
           CASE WHEN r.StatusFlag_ID IS NULL THEN 'UNKNOWN'
                WHEN m.key IS NOT NULL THEN m.key
                ELSE 'STATUS_' || CAST(r.StatusFlag_ID AS VARCHAR) END AS status_key,
           CASE WHEN r.StatusFlag_ID IS NULL THEN '<NA>'
                WHEN m.label IS NOT NULL THEN m.label
                ELSE 'status_' || CAST(r.StatusFlag_ID AS VARCHAR) END AS status_label
    FROM service_reports r LEFT JOIN status_map m ON r.StatusFlag_ID = m.code
),
cats AS (
    SELECT DISTINCT 'StatusFlag_ID' AS "column", CAST(StatusFlag_ID AS VARCHAR) AS value FROM service_reports WHERE StatusFlag_ID IS NOT NULL
    UNION SELECT DISTINCT 'IsActive', CAST(IsActive AS VARCHAR) FROM service_reports WHERE IsActive IS NOT NULL
    UNION SELECT DISTINCT 'source_file', source_file FROM service_reports WHERE source_file IS NOT NULL
    UNION SELECT DISTINCT 'status_label', status_label FROM labelled
)
SELECT "column", value, NULL::VARCHAR AS lo, NULL::VARCHAR AS hi FROM cats
UNION ALL
SELECT 'RepairTime', NULL, CAST(min(RepairTime) AS VARCHAR), CAST(max(RepairTime) AS VARCHAR) FROM service_reports HAVING count(RepairTime) > 0
UNION ALL
SELECT 'CreatedAt', NULL, strftime(min(CreatedAt), '%Y-%m-%d %H:%M:%S'), strftime(max(CreatedAt), '%Y-%m-%d %H:%M:%S') FROM service_reports HAVING count(CreatedAt) > 0
UNION ALL
SELECT 'UpdatedAt', NULL, strftime(min(UpdatedAt), '%Y-%m-%d %H:%M:%S'), strftime(max(UpdatedAt), '%Y-%m-%d %H:%M:%S') FROM service_reports HAVING count(UpdatedAt) > 0
