WITH debts AS (
    SELECT b.id,
           greatest(coalesce(b.importe, 0) - if(b.id > 3318, coalesce(b.comisionapertura, 0), 0)
                    - coalesce(sum(direction * cuotacapital), 0), 0) AS principal_owed,
           if(b.id > 3318, greatest(coalesce(b.comisionapertura, 0) - coalesce(sum(direction * gastoapertura), 0), 0),
               0)
               AS fee_owed
    FROM booked b LEFT JOIN payments p ON p.loan_id = b.id AND p.segment = -1
    WHERE b.id NOT IN (SELECT loan_id FROM extended_loans)
    GROUP BY b.id, b.importe, b.comisionapertura
),
covered AS (
    SELECT i.*, least(pagocancelacion, principal_owed) AS to_principal,
           least(pagocancelacion - to_principal, fee_owed) AS to_fee,
           least(pagocancelacion - to_principal - to_fee, round_even(to_fee * 21, 0)::BIGINT * 0.01) AS to_vat,
           if(d.id < 12801 OR fechapagoefectiva < DATE '2024-10-01', 0, to_vat) AS kept_vat
    FROM cuotas i JOIN debts d ON d.id = i.idcontratos
    WHERE pagocancelacion > 0
)
SELECT id AS installment_id, idcontratos AS loan_id, pagocancelacion::DOUBLE AS prepayment,
       to_principal::DOUBLE AS principal, to_fee::DOUBLE AS origination_fee, kept_vat::DOUBLE AS fee_vat,
       (pagocancelacion - to_principal - to_fee - kept_vat)::DOUBLE AS interest
FROM covered
