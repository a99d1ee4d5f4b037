WITH loans AS (SELECT * FROM booked WHERE fechabanco <= DATE '2025-02-01'),
inflows AS (
    SELECT idcontratos AS loan_id, fechapagoefectiva AS day,
           coalesce(importepago, 0) - coalesce(cuota_intereses_iva, 0) - coalesce(cuotaserviciosiva, 0)
               - coalesce(cuota_gastoapertura_iva, 0) AS cash, [false, true] AS variants
    FROM cuotas WHERE estado IN ('1', '4')
    UNION ALL
    SELECT idcontratos, fechapagoefectiva, coalesce(pagocancelacion, 0), [false, true] FROM cuotas
    UNION ALL
    SELECT a.idcontratos, fechapagoefectiva, coalesce(cuotainteres, 0) + coalesce(cuotacapital, 0), [false, true]
    FROM cuotas_acuerdos i JOIN contratos_acuerdos a ON a.id = i.idcontratos WHERE i.estado IN ('1', '4', '5')
    UNION ALL
    SELECT idcontratos, fechapagoefectivo, coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0), [true]
    FROM coches_vendidos
    UNION ALL
    SELECT loan_id, month, 0, [false, true] FROM loan_months
),
cells AS (
    SELECT with_sales, vintage, datediff('month', vintage, day)::INT AS period, sum(cash) AS amount
    FROM (SELECT *, unnest(variants) AS with_sales FROM inflows) JOIN loans ON loans.id = loan_id
    WHERE day BETWEEN DATE '2017-01-01' AND DATE '2025-02-01'
    GROUP BY 1, 2, 3
)
SELECT with_sales, strftime(vintage, '%Y%m')::INT AS vintage_ym, period, amount::DOUBLE AS received,
       (sum(amount) OVER (PARTITION BY with_sales, vintage ORDER BY period))::DOUBLE AS cumulative,
       (sum(amount) OVER (PARTITION BY with_sales, vintage))::DOUBLE AS total_received,
       (SELECT coalesce(sum(importe), 0) FROM loans WHERE loans.vintage = cells.vintage)::DOUBLE AS granted
FROM cells
WHERE period >= 0 OR amount <> 0
