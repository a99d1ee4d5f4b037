SELECT id AS loan_id,
       CASE WHEN id IN (108, 277, 430, 546, 770) THEN 'forced'
            WHEN id = 322 THEN 'excluded'
            WHEN idproductos NOT IN (3, 13, 14) THEN 'other_product'
            WHEN estado = 2 THEN 'void'
            WHEN fechabanco IS NULL THEN 'not_paid_out'
            WHEN fechabanco < DATE '2017-01-01' OR fechabanco > DATE '2025-02-01' THEN 'out_of_range'
            ELSE 'eligible' END AS reason,
       reason IN ('forced', 'eligible') AS included,
       strftime(fechabanco, '%Y%m')::INT AS vintage_ym
FROM contratos
