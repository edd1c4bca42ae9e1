WITH obs AS (
    SELECT Observation_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM observations
    WHERE Observation_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
titles AS (
    SELECT regexp_replace(obs.title, '^\s+|\s+$', '', 'g') AS title, count(*) AS n
    FROM service_reports r JOIN obs ON obs.id = r.ProblemObservation_ID
    GROUP BY 1
),
ranked AS (
    SELECT title, n, row_number() OVER (ORDER BY n DESC, title) AS rk FROM titles WHERE title <> '' AND title <> '<NA>'
)
SELECT coalesce(nullif(string_agg(title || ' (' || n || ')', ' | ' ORDER BY rk), ''), '-') AS top_problems
FROM ranked WHERE rk <= 3
