SELECT 'SR_ID' AS "column", count(SR_ID)::BIGINT AS count, avg(SR_ID::DOUBLE) AS mean, stddev_samp(SR_ID::DOUBLE) AS std, min(SR_ID)::DOUBLE AS min,
       quantile_cont(SR_ID::DOUBLE, 0.05) AS p5, quantile_cont(SR_ID::DOUBLE, 0.25) AS p25, quantile_cont(SR_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(SR_ID::DOUBLE, 0.75) AS p75, quantile_cont(SR_ID::DOUBLE, 0.95) AS p95, max(SR_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'StatusFlag_ID' AS "column", count(StatusFlag_ID)::BIGINT AS count, avg(StatusFlag_ID::DOUBLE) AS mean, stddev_samp(StatusFlag_ID::DOUBLE) AS std, min(StatusFlag_ID)::DOUBLE AS min,
       quantile_cont(StatusFlag_ID::DOUBLE, 0.05) AS p5, quantile_cont(StatusFlag_ID::DOUBLE, 0.25) AS p25, quantile_cont(StatusFlag_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(StatusFlag_ID::DOUBLE, 0.75) AS p75, quantile_cont(StatusFlag_ID::DOUBLE, 0.95) AS p95, max(StatusFlag_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'Location_ID' AS "column", count(Location_ID)::BIGINT AS count, avg(Location_ID::DOUBLE) AS mean, stddev_samp(Location_ID::DOUBLE) AS std, min(Location_ID)::DOUBLE AS min,
       quantile_cont(Location_ID::DOUBLE, 0.05) AS p5, quantile_cont(Location_ID::DOUBLE, 0.25) AS p25, quantile_cont(Location_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(Location_ID::DOUBLE, 0.75) AS p75, quantile_cont(Location_ID::DOUBLE, 0.95) AS p95, max(Location_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'ProblemObservation_ID' AS "column", count(ProblemObservation_ID)::BIGINT AS count, avg(ProblemObservation_ID::DOUBLE) AS mean, stddev_samp(ProblemObservation_ID::DOUBLE) AS std, min(ProblemObservation_ID)::DOUBLE AS min,
       quantile_cont(ProblemObservation_ID::DOUBLE, 0.05) AS p5, quantile_cont(ProblemObservation_ID::DOUBLE, 0.25) AS p25, quantile_cont(ProblemObservation_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(ProblemObservation_ID::DOUBLE, 0.75) AS p75, quantile_cont(ProblemObservation_ID::DOUBLE, 0.95) AS p95, max(ProblemObservation_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'InternalObservation_ID' AS "column", count(InternalObservation_ID)::BIGINT AS count, avg(InternalObservation_ID::DOUBLE) AS mean, stddev_samp(InternalObservation_ID::DOUBLE) AS std, min(InternalObservation_ID)::DOUBLE AS min,
       quantile_cont(InternalObservation_ID::DOUBLE, 0.05) AS p5, quantile_cont(InternalObservation_ID::DOUBLE, 0.25) AS p25, quantile_cont(InternalObservation_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(InternalObservation_ID::DOUBLE, 0.75) AS p75, quantile_cont(InternalObservation_ID::DOUBLE, 0.95) AS p95, max(InternalObservation_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'ExternalObservation_ID' AS "column", count(ExternalObservation_ID)::BIGINT AS count, avg(ExternalObservation_ID::DOUBLE) AS mean, stddev_samp(ExternalObservation_ID::DOUBLE) AS std, min(ExternalObservation_ID)::DOUBLE AS min,
       quantile_cont(ExternalObservation_ID::DOUBLE, 0.05) AS p5, quantile_cont(ExternalObservation_ID::DOUBLE, 0.25) AS p25, quantile_cont(ExternalObservation_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(ExternalObservation_ID::DOUBLE, 0.75) AS p75, quantile_cont(ExternalObservation_ID::DOUBLE, 0.95) AS p95, max(ExternalObservation_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'ProductStatus_ID' AS "column", count(ProductStatus_ID)::BIGINT AS count, avg(ProductStatus_ID::DOUBLE) AS mean, stddev_samp(ProductStatus_ID::DOUBLE) AS std, min(ProductStatus_ID)::DOUBLE AS min,
       quantile_cont(ProductStatus_ID::DOUBLE, 0.05) AS p5, quantile_cont(ProductStatus_ID::DOUBLE, 0.25) AS p25, quantile_cont(ProductStatus_ID::DOUBLE, 0.5) AS p50,
       quantile_cont(ProductStatus_ID::DOUBLE, 0.75) AS p75, quantile_cont(ProductStatus_ID::DOUBLE, 0.95) AS p95, max(ProductStatus_ID)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'RepairTime' AS "column", count(RepairTime)::BIGINT AS count, avg(RepairTime::DOUBLE) AS mean, stddev_samp(RepairTime::DOUBLE) AS std, min(RepairTime)::DOUBLE AS min,
       quantile_cont(RepairTime::DOUBLE, 0.05) AS p5, quantile_cont(RepairTime::DOUBLE, 0.25) AS p25, quantile_cont(RepairTime::DOUBLE, 0.5) AS p50,
       quantile_cont(RepairTime::DOUBLE, 0.75) AS p75, quantile_cont(RepairTime::DOUBLE, 0.95) AS p95, max(RepairTime)::DOUBLE AS max FROM service_reports
UNION ALL
SELECT 'IsActive' AS "column", count(IsActive)::BIGINT AS count, avg(IsActive::DOUBLE) AS mean, stddev_samp(IsActive::DOUBLE) AS std, min(IsActive)::DOUBLE AS min,
       quantile_cont(IsActive::DOUBLE, 0.05) AS p5, quantile_cont(IsActive::DOUBLE, 0.25) AS p25, quantile_cont(IsActive::DOUBLE, 0.5) AS p50,
       quantile_cont(IsActive::DOUBLE, 0.75) AS p75, quantile_cont(IsActive::DOUBLE, 0.95) AS p95, max(IsActive)::DOUBLE AS max FROM service_reports
