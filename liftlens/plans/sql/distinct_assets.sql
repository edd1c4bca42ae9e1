WITH linked AS (
    SELECT count(DISTINCT a.ChairLift_ID) AS n FROM report_assets a WHERE a.SR_ID IN (SELECT SR_ID FROM service_reports)
),
locs AS (SELECT count(DISTINCT Location_ID) AS n FROM service_reports)
SELECT (CASE WHEN linked.n > 0 THEN linked.n ELSE locs.n END)::BIGINT AS assets FROM linked, locs
