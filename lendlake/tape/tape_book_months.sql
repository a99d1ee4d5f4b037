WITH assigned AS (
    SELECT loan_id, segment, fecha, id,
           strftime(if(estado = '1' AND fechapagoefectiva > fecha
                       AND fechapagoefectiva >= max(fecha) OVER (PARTITION BY loan_id),
                       fechapagoefectiva, fecha), '%Y%m')::INT AS ym
    FROM installments WHERE loan_id IN (SELECT id FROM booked)
)
SELECT loan_id, ym,
       (row_number() OVER (PARTITION BY loan_id, ym ORDER BY segment, fecha, id))::INT AS row_in_month,
       segment, id AS installment_id, row_in_month = count(*) OVER (PARTITION BY loan_id, ym) AS is_month_end,
       (dense_rank() OVER (PARTITION BY loan_id ORDER BY ym) - 1)::INT AS period
FROM assigned FULL JOIN (SELECT loan_id, ym FROM loan_months WHERE ym <= 202502) USING (loan_id, ym)
