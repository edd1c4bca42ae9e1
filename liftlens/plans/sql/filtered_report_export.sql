WITH sc AS (
    SELECT regexp_replace(code, '^\s+|\s+$', '', 'g') AS c,
           regexp_replace(key, '^\s+|\s+$', '', 'g') AS k,
           regexp_replace(label, '^\s+|\s+$', '', 'g') AS l,
           line_no
    FROM status_codes
),
status_map AS (
    SELECT CAST(regexp_extract(c, '^[+-]?[0-9]+') AS BIGINT) AS code, arg_max(l, line_no) AS label
    FROM sc
    WHERE c <> '' AND k <> '' AND l <> '' AND regexp_full_match(c, '[+-]?[0-9]+(\.0*)?')
    GROUP BY 1
)
SELECT r.* FROM service_reports r LEFT JOIN status_map m ON r.StatusFlag_ID = m.code
WHERE r.CreatedAt >= TIMESTAMP '2024-01-01 00:00:00' AND r.CreatedAt <= TIMESTAMP '2025-12-31 00:00:00'
  AND r.StatusFlag_ID IS NOT NULL AND m.label IN ('Open', 'Repair', 'Waiting on return')
  AND r.IsActive = 1
  AND r.RepairTime >= 0 AND r.RepairTime <= 480
