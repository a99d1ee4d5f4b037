SELECT loan_id, ym, b.fechabanco AS origination_date, strftime(month, '%b-%y') AS month_label, status,
       if(status IN ('RPL', 'CPL'), 0, round_even(balance, 0))::DOUBLE AS balance
FROM book JOIN booked b ON b.id = loan_id
WHERE ym <= 202502 AND loan_id IN (
    SELECT id_contrato FROM logs_p2p JOIN def_p2p ON def_p2p.id = p2p_nuevo WHERE nombrepq LIKE 'SPV%')
