WITH RECURSIVE
parents AS (
    SELECT c.id, coalesce(c.importe, 0) AS amount,
           (SELECT max(p.id) FROM contratos p JOIN cuotas i ON i.idcontratos = p.id
               JOIN extended_loans ON loan_id = p.id
            WHERE p.id < c.id AND p.idclientes = c.idclientes AND i.pagocancelacion > 0
              AND i.fechapagoefectiva = c.fechabanco) AS parent_id
    FROM contratos c
),
chains AS (
    SELECT id AS loan_id, parent_id, id AS root_id, 0 AS depth, amount::DECIMAL(22, 2) AS so_far
    FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.id, p.parent_id, c.root_id, c.depth + 1, c.so_far + p.amount
    FROM chains c JOIN parents p ON p.parent_id = c.loan_id
)
SELECT loan_id, parent_id, root_id, depth, so_far::DOUBLE AS chain_amount FROM chains
