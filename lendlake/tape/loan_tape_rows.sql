WITH RECURSIVE
listed AS (
    SELECT id AS loan_id, 0 AS rank, 'origination' AS kind, -1::BIGINT AS segment, 0::BIGINT AS id,
           fechabanco AS due_date, fechabanco AS effective_date, 0 AS due, 0 AS paid, coalesce(importe, 0) AS stated
    FROM booked
    UNION ALL
    SELECT loan_id, if(segment = -1, 1, 2), if(segment = -1, 'original', 'agreement'), segment, id,
           fecha, fechapagoefectiva, coalesce(importecuota, 0), coalesce(importepago, 0), capitalpendiente
    FROM installments
    UNION ALL
    SELECT idcontratos, 3, 'sale', NULL, id, fechapagoefectivo, fechapagoefectivo, NULL,
           coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0), NULL
    FROM coches_vendidos
),
numbered AS (
    SELECT *, (row_number() OVER loan - 1)::INT AS row_seq, last_value(stated IGNORE NULLS) OVER loan AS scheduled
    FROM listed WHERE loan_id IN (SELECT id FROM booked)
    WINDOW loan AS (PARTITION BY loan_id ORDER BY rank, due_date NULLS LAST, id)
),
-- Sales are applied one after the other.
balances AS (
    SELECT loan_id, row_seq, due::DECIMAL(18, 2) AS amount_due, scheduled::DECIMAL(18, 2) AS balance
    FROM numbered WHERE kind <> 'sale'
    UNION ALL
    SELECT n.loan_id, n.row_seq, b.balance, greatest(b.balance - n.paid, 0)
    FROM balances b JOIN numbered n ON n.loan_id = b.loan_id AND n.row_seq = b.row_seq + 1 AND n.kind = 'sale'
)
SELECT loan_id, row_seq, kind, segment, due_date, effective_date, amount_due::DOUBLE AS amount_due,
       paid::DOUBLE AS amount_paid, balance::DOUBLE AS balance
FROM numbered JOIN balances USING (loan_id, row_seq)
