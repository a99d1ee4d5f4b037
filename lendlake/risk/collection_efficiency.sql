WITH billed AS (
    SELECT b.idproductos, strftime(fecha, '%Y%m')::INT AS due_ym, importecuota,
           least(coalesce(importepago, 0), importecuota) AS collected, fechapagoefectiva - fecha AS delay
    FROM cuotas i JOIN booked b ON b.id = i.idcontratos
    WHERE fecha <= DATE '2025-04-30' AND i.estado <> '5' AND importecuota > 0 AND (importepago < 0) IS NOT TRUE
)
SELECT coalesce(idproductos, 0) AS product, coalesce(due_ym, 0) AS ym, count(*) AS installments,
       sum(importecuota)::DOUBLE AS due, sum(if(delay <= 5, collected, 0))::DOUBLE AS collected_5,
       sum(if(delay <= 30, collected, 0))::DOUBLE AS collected_30,
       sum(if(delay <= 90, collected, 0))::DOUBLE AS collected_90, collected_90 / due AS efficiency
FROM billed
GROUP BY ROLLUP (idproductos, due_ym)
HAVING count(*) > 0
