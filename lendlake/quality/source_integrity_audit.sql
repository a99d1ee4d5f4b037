WITH pointing(link, value, is_known) AS (
    SELECT 'cuotas.idcontratos', idcontratos::VARCHAR, idcontratos IN (SELECT id FROM contratos) FROM cuotas
    UNION ALL SELECT 'contratos_acuerdos.idcontratos', idcontratos, idcontratos IN (SELECT id FROM contratos)
        FROM contratos_acuerdos
    UNION ALL SELECT 'coches_vendidos.idcontratos', idcontratos, idcontratos IN (SELECT id FROM contratos)
        FROM coches_vendidos
    UNION ALL SELECT 'logs_contratos.id_contrato', id_contrato, id_contrato IN (SELECT id FROM contratos)
        FROM logs_contratos
    UNION ALL SELECT 'logs_p2p.id_contrato', id_contrato, id_contrato IN (SELECT id FROM contratos) FROM logs_p2p
    UNION ALL SELECT 'cuotas_acuerdos.idcontratos', idcontratos, idcontratos IN (SELECT id FROM contratos_acuerdos)
        FROM cuotas_acuerdos
    UNION ALL SELECT 'contratos.idclientes', idclientes, idclientes IN (SELECT id FROM clientes) FROM contratos
    UNION ALL SELECT 'coches_vendidos_costes.idcoches_vendidos', idcoches_vendidos,
        idcoches_vendidos IN (SELECT id FROM coches_vendidos) FROM coches_vendidos_costes
    UNION ALL SELECT 'logs_p2p.p2p_nuevo', p2p_nuevo, p2p_nuevo IN (SELECT id FROM def_p2p) FROM logs_p2p
    UNION ALL SELECT 'logs_contratos.nuevo_estadov2', nuevo_estadov2,
        nuevo_estadov2 IN (SELECT codigo_estado FROM contratosestados) FROM logs_contratos
),
links(link) AS (
    VALUES ('cuotas.idcontratos'), ('contratos_acuerdos.idcontratos'), ('coches_vendidos.idcontratos'),
           ('logs_contratos.id_contrato'), ('logs_p2p.id_contrato'), ('cuotas_acuerdos.idcontratos'),
           ('contratos.idclientes'), ('coches_vendidos_costes.idcoches_vendidos'), ('logs_p2p.p2p_nuevo'),
           ('logs_contratos.nuevo_estadov2')
)
SELECT link, count(uses) AS row_count, count(uses) - count(value) AS null_rows,
       count(value) FILTER (NOT is_known) AS orphan_rows, count(DISTINCT value) FILTER (NOT is_known) AS orphan_keys,
       coalesce(max(uses), 0) AS max_rows_per_key
FROM links LEFT JOIN (SELECT *, count(value) OVER (PARTITION BY link, value) AS uses FROM pointing) USING (link)
GROUP BY link
