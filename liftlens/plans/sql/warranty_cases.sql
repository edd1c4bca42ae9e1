SELECT count_if((coalesce(regexp_matches(FinanceComment, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(ReasonNoFollowUpAction, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(Solution, '(?i)garant|warranty'), false) OR coalesce(regexp_matches(CauseMalfunction, '(?i)garant|warranty'), false)))::BIGINT AS warranty_cases FROM service_reports
