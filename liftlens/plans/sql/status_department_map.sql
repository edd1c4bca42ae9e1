WITH rule_lines AS (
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
)
SELECT status_name, department FROM dept_map
