SELECT segment, id AS installment_id, loan_id, if(paid < 0, 'Reversal', 'Payment') AS transaction_type,
       (CASE WHEN pagocancelacion > 0 THEN pagocancelacion
             WHEN pagocancelacion < 0 THEN NULL
             WHEN paid >= due THEN coalesce(cuotacapital, 0) + coalesce(gastoapertura, 0)
             ELSE paid END)::DOUBLE AS principal_recovered,
       (CASE WHEN estado = '1' OR estado = '5' AND pagocancelacion IS NOT NULL THEN fechapagoefectiva - fecha
             WHEN estado = '5' THEN 0 END)::INT AS days_late,
       if(paid > 0 AND fechapago > fecha + 5, paid - due, 0)::DOUBLE AS late_fee,
       if(paid > due AND due <> 0 AND fechapago <= fecha + 5, paid - due, 0)::DOUBLE AS plus_fee
FROM (SELECT *, coalesce(importepago, 0) AS paid, coalesce(importecuota, 0) AS due FROM installments)
WHERE loan_id IN (SELECT id FROM booked)
