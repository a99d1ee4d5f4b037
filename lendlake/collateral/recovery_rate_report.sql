WITH per_loan AS (
    SELECT ym, coalesce(first(importe ORDER BY importe IS NULL, id), 0) AS price,
           coalesce(first(devolucion_exceso_venta ORDER BY devolucion_exceso_venta IS NULL, id), 0) AS returned,
           coalesce(first(capitalpendiente ORDER BY capitalpendiente IS NULL, id), 0) AS debt,
           coalesce(sum(cost), 0) AS costs
    FROM sale_expenses GROUP BY idcontratos, ym
)
SELECT ym, sum(price)::DOUBLE AS car_sales, sum(returned)::DOUBLE AS capital_returned,
       sum(debt)::DOUBLE AS pending_capital, sum(costs)::DOUBLE AS expenses, sum(price)::DOUBLE AS net_sale_amount,
       sum(price - returned - debt - costs)::DOUBLE AS sale_margin
FROM per_loan
WHERE ym BETWEEN 202101 AND 202507
GROUP BY ym
