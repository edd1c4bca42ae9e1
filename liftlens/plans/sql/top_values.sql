WITH cells AS (
    SELECT coalesce(CauseMalfunction, '<NA>') AS value, count(*)::BIGINT AS n FROM service_reports GROUP BY 1
),
ranked AS (SELECT *, row_number() OVER (ORDER BY n DESC, value) AS rank FROM cells)
SELECT CAST(rank AS INTEGER) AS rank, value, n FROM ranked WHERE rank <= 20
