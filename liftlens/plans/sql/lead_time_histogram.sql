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
leads AS (
    SELECT (epoch_us(UpdatedAt) - epoch_us(CreatedAt)) / 86400e6 AS lead
    FROM labelled
    WHERE lower(status_label) = 'final' AND CreatedAt IS NOT NULL AND UpdatedAt IS NOT NULL
)
SELECT round_even(lead * 10, 0) / 10 AS days, count(*)::BIGINT AS n FROM leads WHERE lead >= 0 GROUP BY 1
