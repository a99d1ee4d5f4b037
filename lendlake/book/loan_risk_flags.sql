SELECT id AS loan_id,
       ['Not Restructured', 'Restructured', 'Car Sold', 'Restructured & Car Sold'][
           1 + (id IN (SELECT loan_id FROM installments WHERE segment <> -1))::INT
             + 2 * (id IN (SELECT idcontratos FROM coches_vendidos))::INT] AS flag,
       (id IN (SELECT loan_id FROM status_log WHERE status_in = 'NPL'))::INT AS npl_once,
       w.default_date,
       id IN (SELECT loan_id FROM extended_loans) AS extended
FROM booked LEFT JOIN write_offs w ON w.loan_id = booked.id
