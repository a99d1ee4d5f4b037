SELECT installment_id, loan_id, pay_date, cash::DOUBLE AS prepayment, fee::DOUBLE AS origination_fee,
       (cash - fee)::DOUBLE AS principal
FROM (
    SELECT i.id AS installment_id, b.id AS loan_id, i.fechapagoefectiva AS pay_date, i.pagocancelacion AS cash,
           if(b.id <= 3318, 0, coalesce(b.comisionapertura, 0) - coalesce(
               (SELECT sum(direction * p.gastoapertura) FROM payments p WHERE p.loan_id = b.id), 0)) AS fee
    FROM cuotas i JOIN booked b ON b.id = i.idcontratos
    WHERE i.pagocancelacion > 0 AND b.id IN (SELECT loan_id FROM extended_loans)
)
