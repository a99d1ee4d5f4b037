SELECT loan_id, ym, period, status,
       CASE status WHEN 'Amortized' THEN 'Amortizado' WHEN 'IMP' THEN 'Impairments' ELSE status END AS label,
       balance::DOUBLE AS balance
FROM book
WHERE ym <= 202502
