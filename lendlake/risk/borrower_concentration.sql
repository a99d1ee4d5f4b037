SELECT ym, (row_number() OVER largest)::INT AS rank, b.idclientes AS customer_id, count(*) AS loans,
       sum(balance)::DOUBLE AS exposure, sum(balance) / sum(sum(balance)) OVER (PARTITION BY ym) AS share,
       sum(sum(balance)) OVER largest / sum(sum(balance)) OVER (PARTITION BY ym) AS cumulative_share
FROM book JOIN booked b ON b.id = loan_id
WHERE month(month) % 3 = 0 AND balance > 0 AND b.idclientes IS NOT NULL
GROUP BY ym, b.idclientes
WINDOW largest AS (PARTITION BY ym ORDER BY sum(balance) DESC, b.idclientes)
QUALIFY rank <= 20
