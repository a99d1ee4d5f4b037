WITH sales AS (
    SELECT s.id AS sale_id, b.id AS loan_id, s.fechapagoefectivo AS sale_date,
           coalesce(s.importe, 0) - coalesce(s.devolucion_exceso_venta, 0) AS net,
           (SELECT coalesce(sum(c.importe), 0) FROM coches_vendidos_costes c
            WHERE c.idcoches_vendidos = s.id AND c.idtipo = 10) AS vat,
           coalesce((SELECT min(i.capitalpendiente) FROM installments i
                     WHERE i.loan_id = b.id AND i.fechapagoefectiva <= s.fechapagoefectivo), b.importe, 0) AS owed
    FROM coches_vendidos s JOIN booked b ON b.id = s.idcontratos
    WHERE s.fechapagoefectivo IS NOT NULL
)
SELECT sale_id, loan_id, sale_date, net::DOUBLE AS net_paid, (net - vat)::DOUBLE AS principal,
       owed::DOUBLE AS balance_before, greatest(owed - net, 0)::DOUBLE AS balance_after,
       if(net > 0 AND row_number() OVER (PARTITION BY loan_id, net > 0 ORDER BY sale_date, sale_id) = 1,
          greatest(net - owed, 0), 0)::DOUBLE AS sale_fee
FROM sales
