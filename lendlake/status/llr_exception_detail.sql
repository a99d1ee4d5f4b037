SELECT first_log_id, second_log_id, loan_id, ym, 'IMP' AS status_1, 'NPL' AS status_2, 'LLR' AS status_3,
       capital::DOUBLE AS capital
FROM reserve_pairs
WHERE ym >= 201701
