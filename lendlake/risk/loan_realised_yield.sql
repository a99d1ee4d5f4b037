WITH RECURSIVE
cash AS (
    SELECT b.id, greatest(datediff('month', b.fechabanco, day), 1) AS t, sum(amount) AS amount
    FROM (SELECT loan_id, fechapagoefectiva AS day, coalesce(importepago, 0) + coalesce(pagocancelacion, 0) AS amount
          FROM installments
          UNION ALL
          SELECT idcontratos, fechapagoefectivo, coalesce(importe, 0) - coalesce(devolucion_exceso_venta, 0)
          FROM coches_vendidos) JOIN booked b ON b.id = loan_id
    WHERE day IS NOT NULL
    GROUP BY 1, 2 HAVING sum(amount) > 0
),
loans AS (SELECT id, (coalesce(importe, 0) - coalesce(comisionapertura, 0))::DOUBLE AS outlay FROM booked),
-- Bisection on the logarithm of the factor.
search AS (
    SELECT id, outlay, 0::DOUBLE AS x, 16::DOUBLE AS step FROM loans WHERE outlay > 0
    UNION ALL
    SELECT id, outlay, x + if(sum(amount * exp(least(-t * x, 600))) > outlay, step, -step), step / 2
    FROM search JOIN cash USING (id) WHERE step > 1e-14 GROUP BY id, outlay, x, step
)
SELECT id AS loan_id, outlay, (SELECT coalesce(sum(amount), 0) FROM cash WHERE cash.id = loans.id)::DOUBLE AS received,
       (SELECT exp(x) FROM search WHERE search.id = loans.id AND step <= 1e-14) AS monthly_factor
FROM loans
