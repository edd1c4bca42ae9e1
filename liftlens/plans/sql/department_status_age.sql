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
rule_lines AS (
    SELECT line_no,
           regexp_replace(substr(line, strpos(line, '=') + 1), '^\s+|\s+$', '', 'g') AS department,
           unnest(string_split(substr(line, 1, strpos(line, '=') - 1), ',')) AS raw_name
    FROM department_rules
    WHERE strpos(line, '=') > 0
),
rules AS (
    SELECT name AS status_name, arg_max(department, line_no) AS department
    FROM (
        SELECT line_no, department,
               trim(regexp_replace(regexp_replace(lower(raw_name), '[^[:alnum:][:space:]]', '', 'g'), '\s+', ' ', 'g')) AS name
        FROM rule_lines
    )
    WHERE name <> ''
    GROUP BY name
),
aliases(pair, variant, canonical) AS (
    VALUES (0, 'back to dealer with next order', 'back to dealer'), (1, 'tear down', 'teardown')
),
alias_rows AS (
    SELECT CASE WHEN c.department IS NOT NULL THEN a.variant ELSE a.canonical END AS status_name,
           arg_max(coalesce(c.department, v.department), a.pair) AS department
    FROM aliases a
    LEFT JOIN rules c ON c.status_name = a.canonical
    LEFT JOIN rules v ON v.status_name = a.variant
    WHERE coalesce(c.department, v.department) IS NOT NULL
    GROUP BY 1
),
dept_map AS (
    SELECT * FROM rules WHERE status_name NOT IN (SELECT status_name FROM alias_rows)
    UNION ALL
    SELECT * FROM alias_rows
),
ages AS (
    SELECT coalesce(d.department, 'Onbekend') AS department,
           (epoch_us(TIMESTAMP '2026-03-01 00:00:00') - epoch_us(l.UpdatedAt)) / 86400e6 AS age
    FROM labelled l LEFT JOIN dept_map d ON d.status_name = trim(regexp_replace(regexp_replace(lower(l.status_label), '[^[:alnum:][:space:]]', '', 'g'), '\s+', ' ', 'g'))
    WHERE lower(l.status_label) <> 'final' AND l.status_label <> '<NA>' AND l.UpdatedAt IS NOT NULL
)
SELECT department, count(*)::BIGINT AS n,
       round_even(avg(age) * 10, 0) / 10 AS mean_days,
       round_even(quantile_cont(age, 0.5) * 10, 0) / 10 AS median_days,
       round_even(quantile_cont(age, 0.9) * 10, 0) / 10 AS p90_days
FROM ages GROUP BY department
