SELECT lookup, id AS log_id, loan_id, recorded_ym AS ym, status_out, status_in, capital::DOUBLE AS capital
FROM (
    SELECT 'imp_exits' AS lookup, * FROM status_log WHERE status_out = 'IMP' AND recorded_ym BETWEEN 202101 AND 202507
    UNION ALL
    SELECT 'llr_either_side', * FROM status_log WHERE status_in = 'LLR' OR status_out = 'LLR'
)
