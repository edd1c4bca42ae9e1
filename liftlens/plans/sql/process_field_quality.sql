SELECT field, missing_pct FROM (
SELECT 'StatusFlag_ID' AS "field", count_if(StatusFlag_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(StatusFlag_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'CreatedAt' AS "field", count_if(CreatedAt IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(CreatedAt IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'UpdatedAt' AS "field", count_if(UpdatedAt IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(UpdatedAt IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ProblemObservation_ID' AS "field", count_if(ProblemObservation_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ProblemObservation_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'RepairTime' AS "field", count_if(RepairTime IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(RepairTime IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ReasonNoFollowUpAction' AS "field", count_if(ReasonNoFollowUpAction IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ReasonNoFollowUpAction IS NULL) / count(*), 2) AS missing_pct FROM service_reports
)
