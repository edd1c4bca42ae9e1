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
)
SELECT r.SR_ID, r.SRCode, r.StatusFlag_ID, r.Location_ID, r.ProblemObservation_ID, r.InternalObservation_ID, r.ExternalObservation_ID, r.ProductStatus_ID, r.DescriptionMalfunction, r.CauseMalfunction, r.Solution, r.TrackTraceNumber, r.RepairTime, r.FinanceComment, r.ReasonNoFollowUpAction, r.ErrorCode, r.CreatedAt, r.UpdatedAt, r.IsActive, r.source_file FROM labelled r
WHERE r.source_file IN ('sr_export_202501', 'sr_export_202502', 'sr_export_202503', 'sr_export_202504', 'sr_export_202505', 'sr_export_202506')
  AND r.status_label = 'Final'
  AND r.Location_ID IN (3, 7)
  AND r.CreatedAt >= TIMESTAMP '2025-01-01 00:00:00'
  AND r.UpdatedAt <= TIMESTAMP '2026-01-31 00:00:00'
