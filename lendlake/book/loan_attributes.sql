SELECT b.id AS loan_id, b.idclientes AS customer_id, (b.importe - b.comisionapertura)::DOUBLE AS net_amount,
       floor((DATE '2025-02-01' - c.def_fechanacimiento) / 360)::INT AS customer_age,
       c.sueldo_neto::DOUBLE AS salary, b.coche_tasacion::DOUBLE AS collateral, o.nombrepq AS owner,
       CASE WHEN b.coche_tasacion <> 0 AND b.importe / b.coche_tasacion < 0.75
            THEN b.importe / b.coche_tasacion ELSE 0.75 END AS initial_ltv,
       printf('%.2f%%', b.tipo_interes) AS interest_rate
FROM booked b
LEFT JOIN clientes c ON c.id = b.idclientes
LEFT JOIN def_p2p o ON o.id = b.idp2p
