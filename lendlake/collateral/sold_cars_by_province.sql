SELECT c.def_provincia AS province, count(DISTINCT s.idcontratos) AS loans, 100 * loans / sum(loans) OVER () AS percent
FROM coches_vendidos s JOIN clientes c ON c.id = s.idclientes
WHERE s.fechaalta BETWEEN DATE '2023-01-01' AND DATE '2025-07-31' AND c.def_provincia IS NOT NULL
  AND s.id IN (SELECT idcoches_vendidos FROM coches_vendidos_costes WHERE tipo IS NOT NULL)
GROUP BY c.def_provincia
