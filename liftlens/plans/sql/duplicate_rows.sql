SELECT (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM service_reports)))::BIGINT AS duplicate_rows FROM service_reports
