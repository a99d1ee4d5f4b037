SELECT idcontratos AS loan_id, ym, first(idclientes ORDER BY id) AS customer_id,
       (first(importe ORDER BY id) FILTER (importe IS NOT NULL))::DOUBLE AS car_sales,
       (first(capitalpendiente ORDER BY id) FILTER (capitalpendiente IS NOT NULL))::DOUBLE AS pending_capital,
       (first(devolucion_exceso_venta ORDER BY id) FILTER (devolucion_exceso_venta IS NOT NULL))::DOUBLE
           AS capital_returned,
       coalesce(sum(cost), 0)::DOUBLE AS expenses,
       string_agg(DISTINCT idtipo::VARCHAR, ',' ORDER BY idtipo::VARCHAR) AS cost_types, min(categoria) AS category
FROM sale_expenses
GROUP BY idcontratos, ym
