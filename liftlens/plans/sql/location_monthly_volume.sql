WITH loc AS (
    SELECT Location_ID AS id, arg_max(regexp_replace(Title, '^\s+|\s+$', '', 'g'), line_no) AS title
    FROM locations
    WHERE Location_ID IS NOT NULL AND Title IS NOT NULL AND regexp_replace(Title, '^\s+|\s+$', '', 'g') <> ''
    GROUP BY 1
)
SELECT r.Location_ID, CAST(date_trunc('month', r.CreatedAt) AS DATE) AS month,
       coalesce(any_value(loc.title), '<NA>') AS location_title, count(*)::BIGINT AS n
FROM service_reports r LEFT JOIN loc ON loc.id = r.Location_ID
WHERE r.CreatedAt IS NOT NULL
GROUP BY 1, 2
