WITH exposed AS (
    SELECT b.*, EXISTS (
        SELECT 1 FROM book later
        WHERE later.loan_id = b.loan_id AND later.ym > b.ym AND later.ym <= least(b.ym + 100, 202502)
          AND later.status IN ('IMP', 'Impairment')) AS defaults
    FROM book b
    WHERE ym <= 202502 AND balance > 0 AND status NOT IN ('IMP', 'Impairment')
),
stock AS (
    SELECT ym, month_end, status, count(*) AS loans, sum(balance) AS exposure, count(*) FILTER (defaults) AS defaulted,
           coalesce(sum(balance) FILTER (defaults), 0) AS defaulted_exposure
    FROM exposed GROUP BY ALL
),
defaulted AS (SELECT * FROM write_offs WHERE loan_id IN (SELECT id FROM booked)),
inflows AS (
    SELECT loan_id, fechapagoefectiva AS day, coalesce(importepago, 0) + coalesce(pagocancelacion, 0) AS amount
    FROM installments
    UNION ALL
    SELECT idcontratos, fechapagoefectivo, coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0)
    FROM coches_vendidos
    UNION ALL
    SELECT idcontratos, fechapagoefectivo, -c.importe
    FROM coches_vendidos s JOIN coches_vendidos_costes c ON c.idcoches_vendidos = s.id
    WHERE idtipo NOT IN (9, 10)
),
rated AS (
    SELECT *,
           (SELECT coalesce(sum(defaulted) / sum(loans), 0) FROM stock earlier
            WHERE earlier.status = s.status AND earlier.ym <= s.ym - 100) AS default_rate,
           (SELECT sum(exposure) FROM defaulted WHERE default_date <= month_end) AS written_off,
           (SELECT coalesce(sum(amount), 0) FROM defaulted JOIN inflows USING (loan_id)
            WHERE day > default_date AND day <= month_end) AS recovered
    FROM stock s
    WHERE ym >= 202101
)
SELECT ym, status, loans, exposure::DOUBLE AS exposure, default_rate,
       least(greatest(coalesce((written_off - recovered) / nullif(written_off, 0), 1), 0), 1) AS loss_rate,
       exposure * default_rate * loss_rate AS provision,
       if(ym + 100 <= 202502, defaulted_exposure, NULL)::DOUBLE AS defaulted_exposure
FROM rated
