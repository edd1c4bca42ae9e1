WITH codes AS (
    SELECT upper(regexp_replace(ErrorCode, '^\s+|\s+$', '', 'g')) AS t FROM service_reports
),
normalised AS (
    SELECT CASE WHEN regexp_full_match(t, 'E\s*0*[0-9]+') THEN 'E' || regexp_extract(t, '^E\s*0*([0-9]+)$', 1) ELSE t END AS code
    FROM codes WHERE t IS NOT NULL AND t <> ''
),
counted AS (SELECT code, count(*)::BIGINT AS reports FROM normalised GROUP BY code)
SELECT c.code, c.reports, f.code IS NOT NULL AS known, f.title
FROM counted c LEFT JOIN fault_codes f ON f.code = c.code AND f.code LIKE 'E%'
