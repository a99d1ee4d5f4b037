WITH placed AS (
    SELECT i.*, row_number() OVER (PARTITION BY b.id ORDER BY i.fecha, i.id) AS by_date,
           row_number() OVER (PARTITION BY b.id
               ORDER BY if(b.formapago = 6, 0, i.capitalpendiente) DESC NULLS LAST, i.fecha, i.id) AS place
    FROM cuotas i JOIN booked b ON b.id = i.idcontratos
)
SELECT id AS installment_id, idcontratos AS loan_id, place::INT AS position, place <> by_date AS moved,
       (lag(capitalpendiente) OVER loan)::DOUBLE AS previous_balance,
       coalesce(last_value(capitalpendiente_sga IGNORE NULLS) OVER loan, capitalpendiente)::DOUBLE
           AS balance_without_fee
FROM placed
WINDOW loan AS (PARTITION BY idcontratos ORDER BY place)
