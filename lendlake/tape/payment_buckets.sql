WITH days AS (
    SELECT loan_id, fechapagoefectiva AS pay_date, count(*) AS payments,
           first(direction ORDER BY segment, fecha, id) AS way,
           sum(importepago) AS amount, sum(coalesce(cuotacapital, 0)) AS principal,
           sum(coalesce(gastoapertura, 0)) AS fee, sum(coalesce(cuotaservicios, 0)) AS services, sum(vat) AS vat,
           sum(coalesce(cuotainteres, 0)
               + if(excess > 0 AND importecuota <> 0 AND fechapago <= fecha + 5, excess, 0)) AS interest,
           sum(if(importepago > 0 AND fechapago > fecha + 5, excess, 0)) AS late
    FROM (SELECT *, importepago - coalesce(importecuota, 0) AS excess FROM payments)
    WHERE loan_id IN (SELECT id FROM booked) AND fechapagoefectiva IS NOT NULL
    GROUP BY 1, 2
)
SELECT loan_id, pay_date, payments, way < 0 AS reversal, (way * abs(amount))::DOUBLE AS amount,
       (way * abs(principal))::DOUBLE AS principal, (way * abs(fee))::DOUBLE AS origination_fee,
       (way * abs(services))::DOUBLE AS service_fee, (way * abs(vat))::DOUBLE AS vat,
       (way * abs(interest))::DOUBLE AS interest, greatest(way * late, 0)::DOUBLE AS late_fee
FROM days
