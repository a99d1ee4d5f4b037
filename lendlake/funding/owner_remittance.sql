WITH cash AS (
    SELECT i.loan_id, coalesce(h.owner_id, -1) AS owner_id, strftime(fechapagoefectiva, '%Y%m')::INT AS ym,
           coalesce(importepago, 0) AS paid, coalesce(pagocancelacion, 0) AS cancelled
    FROM installments i LEFT JOIN hand_overs h ON h.loan_id = i.loan_id AND h.day <= i.fechapagoefectiva
    WHERE fechapagoefectiva IS NOT NULL AND paid + cancelled <> 0 AND i.loan_id IN (SELECT id FROM booked)
    QUALIFY row_number() OVER (PARTITION BY segment, i.id ORDER BY if(h.day < fechapagoefectiva, -turn, turn)) = 1
)
SELECT owner_id, ym, o.nombrepq AS owner, count(DISTINCT loan_id) AS loans,
       sum(greatest(paid, 0))::DOUBLE AS payments, sum(least(paid, 0))::DOUBLE AS reversals,
       sum(cancelled)::DOUBLE AS cancellations, sum(paid + cancelled)::DOUBLE AS net_cash
FROM cash LEFT JOIN def_p2p o ON o.id = owner_id
GROUP BY 1, 2, 3
