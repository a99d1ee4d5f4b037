WITH live AS (
    SELECT balance AS owed, b.tipo_interes,
           unnest(['ltv', 'age', 'salary', 'term', 'province']) AS dimension,
           unnest([
               CASE WHEN b.coche_tasacion > 0 AND b.importe IS NOT NULL THEN
                   (10 * least(floor((1000 * b.importe)::BIGINT / (100 * b.coche_tasacion)::BIGINT),
                       7))::BIGINT::VARCHAR END,
               (10 * floor((DATE '2025-02-01' - c.def_fechanacimiento) / 3600))::BIGINT::VARCHAR,
               (500 * floor(c.sueldo_neto / 500))::BIGINT::VARCHAR,
               b.numcuotas::VARCHAR,
               c.def_provincia]) AS value
    FROM book JOIN booked b ON b.id = loan_id LEFT JOIN clientes c ON c.id = b.idclientes
    WHERE ym = 202501 AND balance > 0 AND status NOT IN ('IMP', 'Impairment')
)
SELECT dimension, coalesce(value, 'unknown') AS band, count(*) AS loans, sum(owed)::DOUBLE AS balance,
       sum(owed) / sum(sum(owed)) OVER (PARTITION BY dimension) AS share,
       sum(owed * tipo_interes) / sum(owed) FILTER (tipo_interes IS NOT NULL) AS rate
FROM live
GROUP BY 1, 2
