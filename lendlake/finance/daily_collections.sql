WITH cash AS (
    SELECT loan_id, fechapagoefectiva AS pay_date, direction * cuotacapital AS principal,
           direction * gastoapertura AS fee, direction * cuotaservicios AS service, direction * vat AS tax,
           if(importecuota > 0 AND importepago > importecuota, importepago - importecuota, 0) AS excess,
           direction * coalesce(cuotainteres, 0) + excess AS earned,
           if(excess <= 3 AND fechapago <= fecha + 5, excess, 0) AS other
    FROM payments
    UNION ALL BY NAME
    SELECT loan_id, fechapagoefectiva AS pay_date, pagocancelacion AS payoff FROM installments WHERE pagocancelacion > 0
    UNION ALL BY NAME
    SELECT idcontratos AS loan_id, fechapagoefectivo AS pay_date,
           coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0) - (
               SELECT coalesce(sum(c.importe), 0) FROM coches_vendidos_costes c
               WHERE c.idcoches_vendidos = s.id AND idtipo = 10) AS sale
    FROM coches_vendidos s
)
SELECT pay_date, strftime(pay_date, '%Y%m')::INT AS ym, coalesce(sum(principal), 0)::DOUBLE AS amortized,
       coalesce(sum(fee), 0)::DOUBLE AS origination, coalesce(sum(service), 0)::DOUBLE AS services,
       coalesce(sum(earned), 0)::DOUBLE AS interest, coalesce(sum(earned + other), 0)::DOUBLE AS full_interest,
       coalesce(sum(tax), 0)::DOUBLE AS vat, coalesce(sum(payoff), 0)::DOUBLE AS cancellations,
       coalesce(sum(sale), 0)::DOUBLE AS car_sale_revenue
FROM cash
WHERE pay_date IS NOT NULL AND loan_id IN (SELECT id FROM booked)
GROUP BY pay_date
