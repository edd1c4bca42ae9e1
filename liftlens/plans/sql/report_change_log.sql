WITH kept AS (
    SELECT * FROM service_reports
    QUALIFY row_number() OVER (PARTITION BY SR_ID, source_file
                               ORDER BY UpdatedAt DESC NULLS LAST,
                                        StatusFlag_ID DESC NULLS LAST,
                                        SRCode DESC NULLS LAST,
                                        Location_ID DESC NULLS LAST,
                                        ProblemObservation_ID DESC NULLS LAST,
                                        InternalObservation_ID DESC NULLS LAST,
                                        ExternalObservation_ID DESC NULLS LAST,
                                        ProductStatus_ID DESC NULLS LAST,
                                        DescriptionMalfunction DESC NULLS LAST,
                                        CauseMalfunction DESC NULLS LAST,
                                        Solution DESC NULLS LAST,
                                        TrackTraceNumber DESC NULLS LAST,
                                        RepairTime DESC NULLS LAST,
                                        FinanceComment DESC NULLS LAST,
                                        ReasonNoFollowUpAction DESC NULLS LAST,
                                        ErrorCode DESC NULLS LAST,
                                        CreatedAt DESC NULLS LAST,
                                        IsActive DESC NULLS LAST) = 1
),
fields AS (
    SELECT SR_ID, source_file, 'SRCode' AS "column", CAST(SRCode AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'StatusFlag_ID' AS "column", CAST(StatusFlag_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'Location_ID' AS "column", CAST(Location_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'ProblemObservation_ID' AS "column", CAST(ProblemObservation_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'InternalObservation_ID' AS "column", CAST(InternalObservation_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'ExternalObservation_ID' AS "column", CAST(ExternalObservation_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'ProductStatus_ID' AS "column", CAST(ProductStatus_ID AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'DescriptionMalfunction' AS "column", CAST(DescriptionMalfunction AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'CauseMalfunction' AS "column", CAST(CauseMalfunction AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'Solution' AS "column", CAST(Solution AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'TrackTraceNumber' AS "column", CAST(TrackTraceNumber AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'RepairTime' AS "column", CAST(RepairTime AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'FinanceComment' AS "column", CAST(FinanceComment AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'ReasonNoFollowUpAction' AS "column", CAST(ReasonNoFollowUpAction AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'ErrorCode' AS "column", CAST(ErrorCode AS VARCHAR) AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'CreatedAt' AS "column", strftime(CreatedAt, '%Y-%m-%d %H:%M:%S') AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'UpdatedAt' AS "column", strftime(UpdatedAt, '%Y-%m-%d %H:%M:%S') AS value FROM kept
    UNION ALL
    SELECT SR_ID, source_file, 'IsActive' AS "column", CAST(IsActive AS VARCHAR) AS value FROM kept
),
compared AS (
    SELECT SR_ID, source_file, "column", lag(source_file) OVER in_turn AS previous_file, lag(value) OVER in_turn AS old_value, value AS new_value
    FROM fields
    WINDOW in_turn AS (PARTITION BY SR_ID, "column" ORDER BY source_file)
)
SELECT * FROM compared
WHERE previous_file IS NOT NULL AND old_value IS DISTINCT FROM new_value
