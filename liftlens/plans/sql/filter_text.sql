SELECT * FROM service_reports
WHERE coalesce(regexp_matches(DescriptionMalfunction, '(?i)batter(y|ij)'), false)
  AND coalesce(regexp_matches(SRCode, '(?i)^sr-\d*7$'), false)
