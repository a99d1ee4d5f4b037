SELECT loan_id, bool_or(segment = -1) AS by_original, bool_or(segment <> -1) AS by_agreement,
       max(highest) AS last_number
FROM (
    SELECT loan_id, segment, max(numdelacuota) AS highest
    FROM installments
    WHERE loan_id IN (SELECT id FROM contratos)
    GROUP BY loan_id, segment
    HAVING highest = coalesce(max(if(fechapagoefectiva <= DATE '2025-02-01', numdelacuota, NULL)), 0)
)
GROUP BY loan_id
