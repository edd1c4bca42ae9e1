WITH obs AS (
    SELECT Observation_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM observations
    WHERE Observation_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
created AS (SELECT SR_ID, min(CreatedAt) AS created FROM service_reports GROUP BY SR_ID HAVING min(CreatedAt) IS NOT NULL),
cases AS (
    SELECT DISTINCT a.ChairLift_ID, o.title, r.SR_ID, c.created
    FROM service_reports r
    JOIN obs o ON o.id = r.ProblemObservation_ID
    JOIN report_assets a ON a.SR_ID = r.SR_ID
    JOIN created c ON c.SR_ID = r.SR_ID
    WHERE a.ChairLift_ID IS NOT NULL
),
waits AS (
    SELECT title, date_diff('microsecond', lag(created) OVER (PARTITION BY ChairLift_ID, title ORDER BY created), created) / 86400e6 AS days
    FROM cases
),
medians AS (SELECT title, quantile_cont(days, 0.5) AS median_days FROM waits GROUP BY title),
lifts AS (SELECT title, ChairLift_ID, count(*) AS n FROM cases GROUP BY ALL),
counts AS (SELECT title, count(*) AS lifts, count(*) FILTER (WHERE n > 1) AS repeat_lifts FROM lifts GROUP BY title)
SELECT title AS problem, lifts, repeat_lifts, 100.0 * repeat_lifts / lifts AS repeat_pct, median_days
FROM counts JOIN medians USING (title)
