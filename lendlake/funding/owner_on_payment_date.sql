WITH windows AS (
    SELECT *, lead(day, 1, DATE '2025-08-05') OVER (PARTITION BY loan_id ORDER BY turn) AS owner_out FROM hand_overs
)
SELECT i.segment, i.id AS installment_id, i.loan_id, i.fechapagoefectiva AS pay_date,
       w.owner, w.day AS owner_in, w.owner_out
FROM installments i
LEFT JOIN windows w ON w.loan_id = i.loan_id AND i.fechapagoefectiva BETWEEN w.day AND w.owner_out
WHERE i.fechapagoefectiva IS NOT NULL AND i.loan_id IN (SELECT id FROM booked)
QUALIFY row_number() OVER (PARTITION BY i.segment, i.id ORDER BY w.turn) = 1
