SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS position, CAST(substr(code, 2) AS INTEGER) AS nr, code, title FROM fault_codes
