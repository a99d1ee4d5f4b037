WITH rates AS (
    SELECT b.idproductos, avg(if(fechapagoefectiva <= DATE '2025-01-31', 1, 0)) AS paid
    FROM cuotas i JOIN booked b ON b.id = i.idcontratos
    WHERE fecha BETWEEN DATE '2024-02-01' AND DATE '2025-01-31' AND i.estado <> '5'
    GROUP BY 1
)
SELECT idproductos AS product, strftime(fecha, '%Y%m')::INT AS ym, count(DISTINCT b.id) AS loans,
       coalesce(sum(cuotacapital), 0)::DOUBLE AS principal,
       sum(coalesce(cuotainteres, 0) + coalesce(gastoapertura, 0) + coalesce(cuotaservicios, 0))::DOUBLE AS revenue,
       coalesce(any_value(paid), 0) AS pay_rate, revenue * pay_rate AS expected_revenue
FROM cuotas i JOIN booked b ON b.id = i.idcontratos LEFT JOIN rates USING (idproductos)
WHERE b.fechabanco <= DATE '2025-01-31' AND fecha > DATE '2025-01-31'
  AND (fechapagoefectiva <= DATE '2025-01-31') IS NOT TRUE
  AND b.id IN (SELECT loan_id FROM logged_status WHERE ym = 202501 AND status = 'PL')
GROUP BY 1, 2
