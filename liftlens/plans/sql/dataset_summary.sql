WITH per AS (
    SELECT source_file AS dataset, count(*) AS rows_n,
           sum(CAST(SR_ID IS NULL AS BIGINT) + CAST(SRCode IS NULL AS BIGINT) + CAST(StatusFlag_ID IS NULL AS BIGINT) + CAST(Location_ID IS NULL AS BIGINT) + CAST(ProblemObservation_ID IS NULL AS BIGINT) + CAST(InternalObservation_ID IS NULL AS BIGINT) + CAST(ExternalObservation_ID IS NULL AS BIGINT) + CAST(ProductStatus_ID IS NULL AS BIGINT) + CAST(DescriptionMalfunction IS NULL AS BIGINT) + CAST(CauseMalfunction IS NULL AS BIGINT) + CAST(Solution IS NULL AS BIGINT) + CAST(TrackTraceNumber IS NULL AS BIGINT) + CAST(RepairTime IS NULL AS BIGINT) + CAST(FinanceComment IS NULL AS BIGINT) + CAST(ReasonNoFollowUpAction IS NULL AS BIGINT) + CAST(ErrorCode IS NULL AS BIGINT) + CAST(CreatedAt IS NULL AS BIGINT) + CAST(UpdatedAt IS NULL AS BIGINT) + CAST(IsActive IS NULL AS BIGINT) + 0) AS missing_cells
    FROM service_reports GROUP BY source_file
),
dist AS (
    SELECT source_file AS dataset, count(*) AS distinct_rows
    FROM (SELECT DISTINCT source_file, SR_ID,SRCode,StatusFlag_ID,Location_ID,ProblemObservation_ID,InternalObservation_ID,ExternalObservation_ID,ProductStatus_ID,DescriptionMalfunction,CauseMalfunction,Solution,TrackTraceNumber,RepairTime,FinanceComment,ReasonNoFollowUpAction,ErrorCode,CreatedAt,UpdatedAt,IsActive FROM service_reports) GROUP BY source_file
)
SELECT per.dataset, rows_n::BIGINT AS rows, 19::BIGINT AS columns,
       (rows_n - distinct_rows)::BIGINT AS duplicate_rows,
       CASE WHEN rows_n = 0 THEN 0.0 ELSE round_even(100.0 * (rows_n - distinct_rows) / rows_n, 2) END AS duplicate_pct,
       missing_cells::BIGINT AS missing_cells,
       CASE WHEN rows_n = 0 THEN 0.0 ELSE round_even(100.0 * missing_cells / (rows_n * 19), 2) END AS missing_pct,
       9::BIGINT AS numeric_columns, 2::BIGINT AS datetime_columns, 8::BIGINT AS text_columns
FROM per JOIN dist ON dist.dataset = per.dataset
