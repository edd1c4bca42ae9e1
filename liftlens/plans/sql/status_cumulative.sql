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
counts AS (
    SELECT CAST(date_trunc('month', CreatedAt) AS DATE) AS month, status_label, count(*)::BIGINT AS n
    FROM labelled WHERE CreatedAt IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT m.month, s.status_label, coalesce(c.n, 0) AS n
    FROM (SELECT DISTINCT month FROM counts) m
    CROSS JOIN (SELECT DISTINCT status_label FROM counts) s
    LEFT JOIN counts c ON c.month = m.month AND c.status_label = s.status_label
)
SELECT month, status_label, sum(n) OVER (PARTITION BY status_label ORDER BY month)::BIGINT AS cumulative FROM grid
