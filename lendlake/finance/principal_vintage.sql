WITH loans AS (SELECT * FROM booked WHERE fechabanco <= DATE '2025-02-01'),
dated AS (
    SELECT *, coalesce(cuotacapital, 0) + coalesce(gastoapertura, 0) AS principal
    FROM installments WHERE fechapagoefectiva BETWEEN DATE '2017-01-01' AND DATE '2025-02-01'
),
inflows AS (
    SELECT loan_id, fechapagoefectiva AS day, principal, false AS is_sale FROM dated WHERE estado IN ('1', '4')
    UNION ALL
    SELECT loan_id, min(fechapagoefectiva), least(max(coalesce(pagocancelacion, 0)), sum(principal)), false
    FROM dated WHERE estado = '5' AND segment = -1 GROUP BY loan_id
    UNION ALL
    SELECT idcontratos, fechapagoefectivo, least(coalesce(importe, 0), coalesce(capitalpendiente, 0)), true
    FROM coches_vendidos WHERE fechapagoefectivo BETWEEN DATE '2017-01-01' AND DATE '2025-02-01'
),
grid AS (
    SELECT unnest([false, true]) AS with_sales, v.*, m.month_end
    FROM (SELECT vintage, coalesce(sum(importe), 0) AS lent FROM loans GROUP BY vintage) v
    JOIN months m ON m.month >= v.vintage AND m.ym <= 202502
),
cells AS (
    SELECT g.*, (SELECT coalesce(sum(principal), 0) FROM inflows JOIN loans ON loans.id = loan_id
                 WHERE loans.vintage = g.vintage AND last_day(day) = g.month_end
                   AND (g.with_sales OR NOT is_sale)) AS amount
    FROM grid g
)
SELECT with_sales, strftime(vintage, '%Y%m')::INT AS vintage_ym, datediff('month', vintage, month_end)::INT AS period,
       amount::DOUBLE AS collected, lent::DOUBLE AS granted,
       (lent - sum(amount) OVER (PARTITION BY with_sales, vintage))::DOUBLE AS unpaid
FROM cells
