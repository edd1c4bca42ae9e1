WITH t AS (
    SELECT line_no, code AS raw, regexp_replace(code, '^\s+|\s+$', '', 'g') AS s FROM status_codes
),
d AS (
    SELECT *, regexp_replace(regexp_extract(s, '^[+-]?([0-9]+)', 1), '^0+([0-9])', '\1') AS digits FROM t
)
SELECT line_no, raw,
       CASE WHEN s IS NULL THEN NULL
            WHEN regexp_full_match(s, '[+-]?[0-9]+(\.0*)?') THEN
                 (CASE WHEN starts_with(s, '-') AND digits <> '0' THEN '-' ELSE '' END) || digits
            ELSE s END AS key_text
FROM d
