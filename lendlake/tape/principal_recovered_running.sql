WITH running AS (
    SELECT DISTINCT loan_id, fechapagoefectiva AS pay_date,
           coalesce(b.importe, 0) AS lent, coalesce(b.comisionapertura, 0) AS fee,
           sum(direction * coalesce(cuotacapital, 0)) OVER so_far AS principal,
           sum(direction * coalesce(gastoapertura, 0)) OVER so_far AS fee_paid
    FROM payments JOIN booked b ON b.id = loan_id
    WHERE fechapagoefectiva IS NOT NULL
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY fechapagoefectiva)
)
SELECT loan_id, pay_date, capped::DOUBLE AS principal_recovered, (fee - fee_paid)::DOUBLE AS pending_fee,
       (lent - capped - if(loan_id > 3318, fee_paid, 0))::DOUBLE AS principal_outstanding
FROM (SELECT *, least(principal, if(loan_id <= 3318, lent, lent - fee)) AS capped FROM running)
