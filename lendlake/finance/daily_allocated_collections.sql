WITH loans AS (
    SELECT * FROM booked WHERE fechabanco <= DATE '2025-02-01' AND id <> 322
),
live AS (
    SELECT * FROM live_installments WHERE loan_id IN (SELECT id FROM loans)
),
paid AS (
    SELECT * FROM payments SEMI JOIN live USING (segment, id)
),
debts AS (
    SELECT l.id AS loan_id, l.id IN (SELECT loan_id FROM extended_loans) AS extended,
           coalesce(importe, 0) - if(l.id > 3318, coalesce(comisionapertura, 0), 0)
               - coalesce(sum(direction * cuotacapital), 0) AS principal_owed,
           if(l.id > 3318, coalesce(comisionapertura, 0) - coalesce(sum(direction * gastoapertura), 0), 0) AS fee_owed
    FROM loans l LEFT JOIN paid p ON p.loan_id = l.id
    GROUP BY l.id, importe, comisionapertura
),
shortfalls AS (
    SELECT fechapagoefectiva AS pay_date,
           sum(coalesce(cuotacapital, 0) + coalesce(gastoapertura, 0) + coalesce(cuota_gastoapertura_iva, 0)
               + coalesce(cuotainteres, 0) + coalesce(cuotaservicios, 0) + coalesce(cuotaserviciosiva, 0)
               - importepago) AS shortfall
    FROM paid WHERE importepago > 0
    GROUP BY loan_id, fechapagoefectiva HAVING shortfall > 0.02
),
entries AS (
    SELECT fechapagoefectiva AS pay_date, importepago AS received, direction * cuotacapital AS principal,
           direction * gastoapertura AS fee, direction * cuotaservicios AS service, direction * vat AS tax,
           if(importecuota > 0 AND importepago > importecuota, importepago - importecuota, 0) AS excess,
           direction * coalesce(cuotainteres, 0) + excess AS earned,
           if(excess <= 3 AND fechapago <= fecha + 5, excess, 0) AS other
    FROM paid
    UNION ALL BY NAME
    SELECT fechapagoefectiva AS pay_date, pagocancelacion AS payoff,
           if(extended, payoff - fee_owed, least(payoff, greatest(principal_owed, 0))) AS principal,
           if(extended, fee_owed, least(payoff - principal, greatest(fee_owed, 0))) AS fee,
           if(extended OR loan_id < 12801 OR fechapagoefectiva < DATE '2024-10-01', 0,
              least(payoff - principal - fee, round_even(fee * 21, 0)::BIGINT * 0.01)) AS tax,
           payoff - principal - fee - tax AS earned
    FROM live JOIN debts USING (loan_id) WHERE pagocancelacion > 0
    UNION ALL BY NAME
    SELECT pay_date, -(shortfall / 1.21)::DECIMAL(18, 2) AS service, -shortfall - service AS tax FROM shortfalls
    UNION ALL BY NAME
    SELECT fechapagoefectivo AS pay_date, coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0) - (
               SELECT coalesce(sum(c.importe), 0) FROM coches_vendidos_costes c
               WHERE c.idcoches_vendidos = s.id AND idtipo = 10) AS sale
    FROM coches_vendidos s WHERE idcontratos IN (SELECT id FROM loans)
),
days AS (
    SELECT pay_date, coalesce(sum(COLUMNS(* EXCLUDE (pay_date))), 0)
    FROM entries WHERE pay_date IS NOT NULL GROUP BY pay_date
)
SELECT pay_date, strftime(pay_date, '%Y%m')::INT AS ym, principal::DOUBLE AS amortized, fee::DOUBLE AS origination,
       service::DOUBLE AS services, earned::DOUBLE AS interest, (earned + other)::DOUBLE AS full_interest,
       tax::DOUBLE AS vat, payoff::DOUBLE AS cancellations, sale::DOUBLE AS car_sale_revenue,
       (received + payoff + sale)::DOUBLE AS cash,
       (received + payoff - principal - fee - service - earned - tax)::DOUBLE AS unallocated
FROM days
