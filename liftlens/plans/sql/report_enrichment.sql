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
loc AS (
    SELECT Location_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM locations
    WHERE Location_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
obs AS (
    SELECT Observation_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM observations
    WHERE Observation_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
pst AS (
    SELECT ProductStatus_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM product_statuses
    WHERE ProductStatus_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
lty AS (
    SELECT LogType_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM log_types
    WHERE LogType_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
),
logs AS (
    SELECT b.SR_ID, array_to_string(list_sort(list(DISTINCT t.title)), ', ') AS log_types
    FROM report_log_types b JOIN lty t ON t.id = b.LogType_ID
    GROUP BY b.SR_ID
),
lifts AS (
    SELECT SR_ID, array_to_string(list_sort(list(DISTINCT CAST(ChairLift_ID AS VARCHAR))), ', ') AS chairlift_ids
    FROM report_assets GROUP BY SR_ID
)
SELECT r.SR_ID, r.SRCode, r.StatusFlag_ID, r.Location_ID, r.ProblemObservation_ID, r.InternalObservation_ID, r.ExternalObservation_ID, r.ProductStatus_ID, r.DescriptionMalfunction, r.CauseMalfunction, r.Solution, r.TrackTraceNumber, r.RepairTime, r.FinanceComment, r.ReasonNoFollowUpAction, r.ErrorCode, r.CreatedAt, r.UpdatedAt, r.IsActive, r.source_file, r.status_key, r.status_label,
       loc.title AS location_title, pst.title AS product_status_title,
       p.title AS problem_category_title, i.title AS internal_observation_title, e.title AS external_observation_title,
       logs.log_types, lifts.chairlift_ids
FROM labelled r
LEFT JOIN loc ON loc.id = r.Location_ID
LEFT JOIN pst ON pst.id = r.ProductStatus_ID
LEFT JOIN obs p ON p.id = r.ProblemObservation_ID
LEFT JOIN obs i ON i.id = r.InternalObservation_ID
LEFT JOIN obs e ON e.id = r.ExternalObservation_ID
LEFT JOIN logs ON logs.SR_ID = r.SR_ID
LEFT JOIN lifts ON lifts.SR_ID = r.SR_ID
