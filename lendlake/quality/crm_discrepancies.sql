SELECT ym, status, loan_id, any_value(side) AS only_in
FROM crm_and_book
GROUP BY ym, status, loan_id
HAVING count(*) = 1
