WITH fees AS (
    SELECT *, importepago - importecuota AS fee,
           CASE WHEN fechapago > fecha + 5 AND importepago > 0 AND fee <> 0 THEN 'late'
                WHEN fechapago <= fecha + 5 AND fee > 0 AND importecuota <> 0 THEN 'extra' END AS kind
    FROM installments WHERE loan_id IN (SELECT id FROM booked)
)
SELECT segment, id AS installment_id, loan_id, kind, fee::DOUBLE AS gross, round(fee / 1.16, 2) AS net,
       round(0.16 * fee / 1.16, 2) AS vat,
       round(coalesce(cuota_intereses_iva, 0) + if(kind = 'extra', vat, 0), 2) AS interest_vat
FROM fees
WHERE kind IS NOT NULL
