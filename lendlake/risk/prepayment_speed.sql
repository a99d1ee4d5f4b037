WITH endings AS (
    SELECT idcontratos AS loan_id, min(if(pagocancelacion > 0, fechapagoefectiva, NULL)) AS paid_off,
           max(fecha) AS last_due,
           idcontratos IN (SELECT loan_id FROM extended_loans) AS extended
    FROM cuotas GROUP BY idcontratos
)
SELECT b.idproductos AS product, ym, count(*) AS exposed,
       count(*) FILTER (paid_off <= month_end AND NOT extended) AS payoffs,
       count(*) FILTER (paid_off <= month_end AND extended) AS extensions,
       payoffs / exposed AS monthly_rate, 1 - pow(1 - monthly_rate, 12) AS annual_rate
FROM loan_months JOIN endings USING (loan_id) JOIN booked b ON b.id = loan_id
WHERE month <= coalesce(paid_off, last_due)
GROUP BY 1, 2
