WITH card AS (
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
),
vals AS (
SELECT 'SRCode' AS "column", coalesce(SRCode, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'DescriptionMalfunction' AS "column", coalesce(DescriptionMalfunction, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'CauseMalfunction' AS "column", coalesce(CauseMalfunction, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'Solution' AS "column", coalesce(Solution, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'TrackTraceNumber' AS "column", coalesce(TrackTraceNumber, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'FinanceComment' AS "column", coalesce(FinanceComment, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'ReasonNoFollowUpAction' AS "column", coalesce(ReasonNoFollowUpAction, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'ErrorCode' AS "column", coalesce(ErrorCode, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
UNION ALL
SELECT 'source_file' AS "column", coalesce(source_file, '<NA>') AS value, count(*) AS n FROM service_reports GROUP BY 2
),
ranked AS (
    SELECT v."column", v.value, v.n, row_number() OVER (PARTITION BY v."column" ORDER BY v.n DESC, v.value) AS rank
    FROM vals v JOIN card c ON c."column" = v."column"
    WHERE c.n_distinct BETWEEN 1 AND 20
)
SELECT r."column", CAST(r.rank AS INTEGER) AS rank, r.value, r.n::BIGINT AS n,
       round_even(100.0 * r.n / (SELECT count(*) FROM service_reports), 2) AS pct, c.n_distinct
FROM ranked r JOIN card c ON c."column" = r."column"
WHERE r.rank <= 5
