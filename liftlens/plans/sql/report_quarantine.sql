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
checked AS (
    SELECT r.* EXCLUDE (status_key, status_label),
           list_filter([
               CASE WHEN Location_ID NOT IN (SELECT id FROM loc) THEN 'unknown_location' END,
               CASE WHEN ProblemObservation_ID NOT IN (SELECT id FROM obs) OR InternalObservation_ID NOT IN (SELECT id FROM obs)
                      OR ExternalObservation_ID NOT IN (SELECT id FROM obs) THEN 'unknown_observation' END,
               CASE WHEN ProductStatus_ID NOT IN (SELECT id FROM pst) THEN 'unknown_product_status' END,
               CASE WHEN StatusFlag_ID NOT IN (SELECT code FROM status_map) THEN 'unknown_status' END,
               CASE WHEN UpdatedAt < CreatedAt THEN 'updated_before_created' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM labelled r
)
SELECT * FROM checked WHERE len(reasons) > 0
