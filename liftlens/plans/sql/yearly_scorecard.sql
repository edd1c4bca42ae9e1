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
obs AS (
    SELECT Observation_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM observations
    WHERE Observation_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
yr AS (
    SELECT *, year(CreatedAt) AS y FROM labelled WHERE CreatedAt IS NOT NULL AND year(CreatedAt) IN (2024, 2025)
),
base AS (
    SELECT y, count(*) AS reports, count_if(regexp_matches(lower(status_label), 'open|repair|waiting')) AS open, count_if(coalesce(regexp_matches(FinanceComment, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(ReasonNoFollowUpAction, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(Solution, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(CauseMalfunction, '(?i)garant|warranty'), false)) AS warranty_cases FROM yr GROUP BY y
),
titles AS (
    SELECT y, regexp_replace(obs.title, '^\s+|\s+$', '', 'g') AS title, count(*) AS n
    FROM yr JOIN obs ON obs.id = yr.ProblemObservation_ID GROUP BY 1, 2
),
ranked AS (
    SELECT y, title, n, row_number() OVER (PARTITION BY y ORDER BY n DESC, title) AS rk
    FROM titles WHERE title <> '' AND title <> '<NA>'
),
top1 AS (
    SELECT y, string_agg(title || ' (' || n || ')', ' | ' ORDER BY rk) AS t FROM ranked WHERE rk <= 1 GROUP BY y
),
top3 AS (
    SELECT y, string_agg(title || ' (' || n || ')', ' | ' ORDER BY rk) AS t FROM ranked WHERE rk <= 3 GROUP BY y
),
years(y) AS (VALUES (2024), (2025)),
cells AS (
    SELECT years.y,
           coalesce(base.reports, 0) AS reports,
           coalesce(base.open, 0) AS open,
           coalesce(base.reports, 0) - coalesce(base.open, 0) AS closed,
           coalesce(top1.t, '-') AS top_cause,
           coalesce(base.warranty_cases, 0) AS warranty_cases,
           coalesce(top3.t, '-') AS top_3_causes
    FROM years LEFT JOIN base ON base.y = years.y LEFT JOIN top1 ON top1.y = years.y LEFT JOIN top3 ON top3.y = years.y
),
target AS (
    SELECT (SELECT CASE WHEN l.n > 0 THEN l.n ELSE c.n END FROM
        (SELECT count(DISTINCT a.ChairLift_ID) AS n FROM report_assets a WHERE a.SR_ID IN (SELECT SR_ID FROM service_reports WHERE CreatedAt IS NOT NULL AND year(CreatedAt) = 2025)) l,
        (SELECT count(DISTINCT Location_ID) AS n FROM service_reports WHERE CreatedAt IS NOT NULL AND year(CreatedAt) = 2025) c) AS t2025,
           (SELECT CASE WHEN l.n > 0 THEN l.n ELSE c.n END FROM
        (SELECT count(DISTINCT a.ChairLift_ID) AS n FROM report_assets a WHERE a.SR_ID IN (SELECT SR_ID FROM service_reports WHERE true)) l,
        (SELECT count(DISTINCT Location_ID) AS n FROM service_reports WHERE true) c) AS tall
)
SELECT metric, previous, target_year, target FROM (
SELECT 0 AS ord, 'reports' AS metric, max(CASE WHEN y = 2024 THEN CAST(reports AS VARCHAR) END) AS previous, max(CASE WHEN y = 2025 THEN CAST(reports AS VARCHAR) END) AS target_year, (SELECT CAST(CASE WHEN t2025 > 0 THEN t2025 ELSE tall END AS VARCHAR) FROM target) AS target FROM cells
UNION ALL
SELECT 1 AS ord, 'open' AS metric, max(CASE WHEN y = 2024 THEN CAST(open AS VARCHAR) END) AS previous, max(CASE WHEN y = 2025 THEN CAST(open AS VARCHAR) END) AS target_year, '-' AS target FROM cells
UNION ALL
SELECT 2 AS ord, 'closed' AS metric, max(CASE WHEN y = 2024 THEN CAST(closed AS VARCHAR) END) AS previous, max(CASE WHEN y = 2025 THEN CAST(closed AS VARCHAR) END) AS target_year, '-' AS target FROM cells
UNION ALL
SELECT 3 AS ord, 'top_cause' AS metric, max(CASE WHEN y = 2024 THEN top_cause END) AS previous, max(CASE WHEN y = 2025 THEN top_cause END) AS target_year, '-' AS target FROM cells
UNION ALL
SELECT 4 AS ord, 'warranty_cases' AS metric, max(CASE WHEN y = 2024 THEN CAST(warranty_cases AS VARCHAR) END) AS previous, max(CASE WHEN y = 2025 THEN CAST(warranty_cases AS VARCHAR) END) AS target_year, '-' AS target FROM cells
UNION ALL
SELECT 5 AS ord, 'top_3_causes' AS metric, max(CASE WHEN y = 2024 THEN top_3_causes END) AS previous, max(CASE WHEN y = 2025 THEN top_3_causes END) AS target_year, '-' AS target FROM cells
) ORDER BY ord
