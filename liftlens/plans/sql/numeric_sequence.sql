SELECT (row_number() OVER (ORDER BY SR_ID, source_file, UpdatedAt NULLS FIRST, RepairTime) - 1)::BIGINT AS position, RepairTime AS value
FROM service_reports WHERE RepairTime IS NOT NULL
