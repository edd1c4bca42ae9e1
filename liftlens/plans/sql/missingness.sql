SELECT 'SR_ID' AS "column", count_if(SR_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(SR_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'SRCode' AS "column", count_if(SRCode IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(SRCode IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'StatusFlag_ID' AS "column", count_if(StatusFlag_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(StatusFlag_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'Location_ID' AS "column", count_if(Location_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(Location_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ProblemObservation_ID' AS "column", count_if(ProblemObservation_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ProblemObservation_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'InternalObservation_ID' AS "column", count_if(InternalObservation_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(InternalObservation_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ExternalObservation_ID' AS "column", count_if(ExternalObservation_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ExternalObservation_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ProductStatus_ID' AS "column", count_if(ProductStatus_ID IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ProductStatus_ID IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'DescriptionMalfunction' AS "column", count_if(DescriptionMalfunction IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(DescriptionMalfunction IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'CauseMalfunction' AS "column", count_if(CauseMalfunction IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(CauseMalfunction IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'Solution' AS "column", count_if(Solution IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(Solution IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'TrackTraceNumber' AS "column", count_if(TrackTraceNumber IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(TrackTraceNumber IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'RepairTime' AS "column", count_if(RepairTime IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(RepairTime IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'FinanceComment' AS "column", count_if(FinanceComment IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(FinanceComment IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ReasonNoFollowUpAction' AS "column", count_if(ReasonNoFollowUpAction IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ReasonNoFollowUpAction IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'ErrorCode' AS "column", count_if(ErrorCode IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(ErrorCode IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'CreatedAt' AS "column", count_if(CreatedAt IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(CreatedAt IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'UpdatedAt' AS "column", count_if(UpdatedAt IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(UpdatedAt IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'IsActive' AS "column", count_if(IsActive IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(IsActive IS NULL) / count(*), 2) AS missing_pct FROM service_reports
UNION ALL
SELECT 'source_file' AS "column", count_if(source_file IS NULL)::BIGINT AS missing, round_even(100.0 * count_if(source_file IS NULL) / count(*), 2) AS missing_pct FROM service_reports
