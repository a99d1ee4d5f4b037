WITH gaps AS (
    SELECT *, capitalpendiente - lag(capitalpendiente IGNORE NULLS) OVER (PARTITION BY idcontratos ORDER BY fecha, id)
               AS rise,
           coalesce(list_sum([cuotacapital, cuotainteres, gastoapertura, cuotaservicios, cuotaseguro,
               cuotasegurocapital,
                              cuota_intereses_iva, cuotaserviciosiva, cuota_gastoapertura_iva]), 0) - importecuota
                                  AS surplus
    FROM cuotas
)
SELECT id AS installment_id, 'balance_rises' AS rule, idcontratos AS loan_id,
       rise::DOUBLE AS gap FROM gaps WHERE rise > 0
UNION ALL
SELECT id, 'components_differ', idcontratos, surplus FROM gaps WHERE abs(surplus) > 0.02
UNION ALL
SELECT id, 'paid_short', idcontratos, importecuota - importepago FROM cuotas
WHERE estado = '1' AND importepago > 0 AND importepago < importecuota - 0.02
UNION ALL
SELECT id, 'unmatched_reversal', idcontratos, importepago FROM cuotas r
WHERE importepago < 0 AND NOT EXISTS (
    SELECT 1 FROM cuotas p
    WHERE p.idcontratos = r.idcontratos AND p.importepago = -r.importepago
        AND p.fechapagoefectiva <= r.fechapagoefectiva)
