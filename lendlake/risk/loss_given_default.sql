WITH recovered AS (
    SELECT w.*,
           (SELECT coalesce(sum(coalesce(importepago, 0) + coalesce(pagocancelacion, 0)), 0) FROM installments i
            WHERE i.loan_id = w.loan_id AND fechapagoefectiva > default_date) AS cash,
           (SELECT coalesce(sum(coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0)), 0) FROM coches_vendidos
            WHERE idcontratos = w.loan_id AND fechapagoefectivo > default_date) AS sold,
           (SELECT coalesce(sum(c.importe), 0)
            FROM coches_vendidos s JOIN coches_vendidos_costes c ON c.idcoches_vendidos = s.id
            WHERE idcontratos = w.loan_id AND fechapagoefectivo > default_date AND idtipo NOT IN (9, 10)) AS costs
    FROM write_offs w WHERE loan_id IN (SELECT id FROM booked)
)
SELECT loan_id, default_date, exposure::DOUBLE AS exposure, cash::DOUBLE AS cash_recovered,
       sold::DOUBLE AS sale_recovered,
       costs::DOUBLE AS sale_costs, (exposure - cash - sold + costs)::DOUBLE AS loss,
       coalesce(loss / nullif(exposure, 0), 0) AS loss_rate
FROM recovered
