WITH texts AS (
    SELECT file_name, replace(text, chr(13) || chr(10), chr(10)) AS t FROM support_mails
),
runs AS (
    SELECT file_name,
           regexp_extract_all(regexp_extract(t, '(?i)\|E\|([^|\n\r]*)', 1), '[0-9]+') AS re,
           regexp_extract_all(regexp_extract(t, '(?i)\|W\|([^|\n\r]*)', 1), '[0-9]+') AS rw
    FROM texts
),
masks AS (
    SELECT file_name,
           CASE WHEN len(re) = 4 THEN ((CAST(re[1] AS HUGEINT) % 256) * 16777216 + (CAST(re[2] AS HUGEINT) % 65536) * 65536
                + (CAST(re[3] AS HUGEINT) % 16777216) * 256 + CAST(re[4] AS HUGEINT) % 4294967296) % 4294967296 END AS me,
           CASE WHEN len(rw) = 4 THEN ((CAST(rw[1] AS HUGEINT) % 256) * 16777216 + (CAST(rw[2] AS HUGEINT) % 65536) * 65536
                + (CAST(rw[3] AS HUGEINT) % 16777216) * 256 + CAST(rw[4] AS HUGEINT) % 4294967296) % 4294967296 END AS mw
    FROM runs
)
SELECT file_name,
       CASE WHEN me IS NOT NULL THEN list_transform(list_filter(range(32), lambda i: (CAST(me AS BIGINT) >> i) & 1 = 1), lambda i: 'E' || i) END AS error_bits,
       CASE WHEN mw IS NOT NULL THEN list_transform(list_filter(range(32), lambda i: (CAST(mw AS BIGINT) >> i) & 1 = 1), lambda i: 'W' || i) END AS warning_bits
FROM masks
