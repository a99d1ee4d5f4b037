SELECT i.id AS installment_id, b.id AS loan_id, pagocancelacion::DOUBLE AS prepayment,
       coalesce(lag(fecha) OVER loan, b.fechabanco) AS previous_due,
       if(fechapago <= previous_due + 5, 1, 0) AS within_grace, abs(fechapago - previous_due)::INT AS days_apart,
       coalesce(lag(capitalpendiente) OVER loan, b.importe, 0)::DOUBLE AS previous_balance,
       coalesce(lag(capitalpendiente_sga IGNORE NULLS) OVER loan, lag(capitalpendiente) OVER loan,
                coalesce(b.importe, 0) - coalesce(b.comisionapertura, 0))::DOUBLE AS principal,
       if(row_number() OVER loan = 1, coalesce(b.comisionapertura, 0),
          coalesce(lag(gastoapertura) OVER loan, lag(capitalpendiente - capitalpendiente_sga) OVER loan, 0))::DOUBLE
           AS origination_fee,
       principal * b.comision_amortizacion / 100 AS early_fee
FROM cuotas i JOIN booked b ON b.id = i.idcontratos
WINDOW loan AS (PARTITION BY b.id ORDER BY fecha, i.id)
QUALIFY pagocancelacion > 0
