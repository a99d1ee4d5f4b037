WITH signed AS (
    SELECT year(fechaalta)::INT AS signed_year, importe,
           (row_number() OVER (PARTITION BY idcontratos ORDER BY fechaalta, id))::INT AS attempt,
           (SELECT sum(importecuota) FROM cuotas_acuerdos i
            WHERE i.idcontratos = a.id AND fecha <= DATE '2025-07-31' AND (importepago < 0) IS NOT TRUE) AS billed,
           (SELECT sum(coalesce(importepago, 0) + coalesce(pagocancelacion, 0)) FROM cuotas_acuerdos i
            WHERE i.idcontratos = a.id AND fechapagoefectiva <= DATE '2025-07-31') AS paid,
           EXISTS (SELECT 1 FROM status_log l WHERE l.loan_id = a.idcontratos AND status_in = 'NPL'
                   AND l.fecha - a.fechaalta BETWEEN 1 AND 365) AS lapsed
    FROM contratos_acuerdos a WHERE estado <> 2 AND fechaalta IS NOT NULL
)
SELECT signed_year, attempt, count(*) AS agreements, coalesce(sum(importe), 0)::DOUBLE AS amount,
       coalesce(sum(billed), 0)::DOUBLE AS due, coalesce(sum(paid), 0)::DOUBLE AS collected,
       coalesce(collected / nullif(due, 0), 0) AS collection_rate, count(*) FILTER (lapsed) AS relapsed
FROM signed
GROUP BY signed_year, attempt
