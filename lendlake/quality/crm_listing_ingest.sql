SELECT *, CASE WHEN status IS NULL THEN 'no_status' WHEN ym IS NULL THEN 'bad_period'
               WHEN loan_id IS NULL THEN 'no_loan_id' WHEN entered_on IS NULL THEN 'bad_date'
               WHEN entered_on > last_day(make_date(ym // 100, ym % 100, 1)) THEN 'after_period'
               ELSE 'accepted' END AS outcome
FROM crm_lines
