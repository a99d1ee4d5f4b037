SELECT loan_id, row_no, segment, id AS installment_id FROM live_installments
