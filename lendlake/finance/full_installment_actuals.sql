SELECT k.loan_id, k.ym, k.status, k.balance::DOUBLE AS balance,
       coalesce(sum(importepago), 0)::DOUBLE AS installment,
       coalesce(sum(direction * cuotacapital), 0)::DOUBLE AS principal,
       coalesce(sum(direction * gastoapertura), 0)::DOUBLE AS origination_fee,
       coalesce(sum(direction * cuotainteres), 0)::DOUBLE AS interest,
       coalesce(sum(direction * cuotaservicios), 0)::DOUBLE AS service_fee,
       coalesce(sum(direction * vat), 0)::DOUBLE AS vat,
       (SELECT coalesce(sum(i.pagocancelacion), 0) FROM installments i JOIN extended_loans USING (loan_id)
        WHERE i.loan_id = k.loan_id AND last_day(i.fechapagoefectiva) = k.month_end)::DOUBLE AS extension_prepayment,
       (SELECT coalesce(sum(s.importe), 0) FROM coches_vendidos s
        WHERE s.idcontratos = k.loan_id AND last_day(s.fechapagoefectivo) = k.month_end)::DOUBLE AS car_sale,
       b.coche_matricula AS plate, c.def_nifcif AS tax_id
FROM book k
JOIN booked b ON b.id = k.loan_id
LEFT JOIN clientes c ON c.id = b.idclientes
LEFT JOIN payments p ON p.loan_id = k.loan_id AND last_day(p.fechapagoefectiva) = k.month_end
WHERE k.ym <= 202502
GROUP BY k.loan_id, k.ym, k.month_end, k.status, k.balance, b.coche_matricula, c.def_nifcif
