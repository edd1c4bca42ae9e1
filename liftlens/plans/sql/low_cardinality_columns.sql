SELECT * FROM (
SELECT 'SRCode' AS "column", count(DISTINCT SRCode)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'DescriptionMalfunction' AS "column", count(DISTINCT DescriptionMalfunction)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'CauseMalfunction' AS "column", count(DISTINCT CauseMalfunction)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'Solution' AS "column", count(DISTINCT Solution)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'TrackTraceNumber' AS "column", count(DISTINCT TrackTraceNumber)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'FinanceComment' AS "column", count(DISTINCT FinanceComment)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'ReasonNoFollowUpAction' AS "column", count(DISTINCT ReasonNoFollowUpAction)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'ErrorCode' AS "column", count(DISTINCT ErrorCode)::BIGINT AS n_distinct FROM service_reports
UNION ALL
SELECT 'source_file' AS "column", count(DISTINCT source_file)::BIGINT AS n_distinct FROM service_reports
) WHERE n_distinct <= 50
