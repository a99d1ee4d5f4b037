WITH days AS (
    SELECT loan_id, fechapagoefectiva AS pay_date, sum(importepago) AS received,
           sum(coalesce(cuotaservicios, 0)) AS services, sum(coalesce(cuotaserviciosiva, 0)) AS services_vat,
           services + services_vat + sum(coalesce(cuotacapital, 0) + coalesce(gastoapertura, 0)
               + coalesce(cuota_gastoapertura_iva, 0) + coalesce(cuotainteres, 0)) AS charged
    FROM payments
    WHERE segment = -1 AND importepago > 0 AND fechapagoefectiva IS NOT NULL AND loan_id IN (SELECT id FROM booked)
    GROUP BY 1, 2
)
SELECT loan_id, pay_date, received::DOUBLE AS paid, charged::DOUBLE AS components,
       (charged - received)::DOUBLE AS shortfall, round(services - shortfall / 1.21, 2) AS service_fee,
       round(services_vat - 0.21 * shortfall / 1.21, 2) AS service_fee_vat
FROM days
WHERE charged - received > 0.02
