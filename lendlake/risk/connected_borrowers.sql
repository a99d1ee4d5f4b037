WITH RECURSIVE
marks AS (
    SELECT DISTINCT id, kind,
           translate(trim(value, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS mark
    FROM (SELECT id, 'tax id' AS kind, def_nifcif AS value FROM clientes
          UNION ALL
          SELECT idclientes, 'plate', coche_matricula FROM contratos WHERE idclientes IN (SELECT id FROM clientes))
    WHERE mark <> ''
),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM marks a JOIN marks b USING (kind, mark)),
reached AS (
    SELECT id AS customer_id, id AS other FROM clientes
    UNION
    SELECT customer_id, b FROM reached JOIN links ON a = other
),
members AS (
    SELECT customer_id, min(other) AS group_id,
           (SELECT count(*) FROM contratos WHERE idclientes = customer_id) AS loans,
           (SELECT coalesce(sum(importe), 0) FROM contratos WHERE idclientes = customer_id) AS amount
    FROM reached GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER linked AS group_customers, (sum(loans) OVER linked)::BIGINT AS group_loans,
       (sum(amount) OVER linked)::DOUBLE AS group_amount
FROM members
WINDOW linked AS (PARTITION BY group_id)
