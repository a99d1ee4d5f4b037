WITH ruled AS (
    SELECT m.loan_id, m.ym,
           (SELECT last(status_in ORDER BY fecha_completa, l.id) FROM status_log l
            WHERE l.loan_id = m.loan_id AND last_day(l.fecha) = m.month_end AND status_in IS NOT NULL) AS logged,
           last_day(b.fechafinreal) = m.month_end AND b.fechafinreal <= DATE '2025-02-01' AS repaid,
           EXISTS (SELECT 1 FROM installments i WHERE i.loan_id = m.loan_id AND i.estado = '5'
                   AND last_day(i.fecha) = m.month_end AND i.fechapagoefectiva <= m.month_end) AS cancelled,
           m.period = 0 OR EXISTS (SELECT 1 FROM cuotas i WHERE i.idcontratos = m.loan_id AND i.estado = '1'
                   AND last_day(i.fecha) = m.month_end AND last_day(i.fechapagoefectiva) = m.month_end) AS paid
    FROM loan_months m JOIN booked b ON b.id = m.loan_id
    WHERE m.ym <= 202502
)
SELECT loan_id, ym,
       last_value(CASE WHEN repaid THEN 'Amortized' WHEN logged IS NOT NULL THEN logged
                       WHEN cancelled THEN 'Amortized' WHEN paid THEN 'PL' END IGNORE NULLS)
           OVER (PARTITION BY loan_id ORDER BY ym) AS status,
       CASE WHEN repaid THEN 'repaid' WHEN logged IS NOT NULL THEN 'logged'
            WHEN cancelled THEN 'cancelled' WHEN paid THEN 'paid' ELSE 'carried' END AS rule
FROM ruled
