WITH held AS (
    SELECT b.*, status IN ('IMP', 'Impairment') AS impaired, if(impaired, 0, balance) AS exposure,
           coalesce((SELECT last(h.owner_id ORDER BY turn) FROM hand_overs h
                     WHERE h.loan_id = b.loan_id AND h.day - 1 <= b.month_end), -1) AS holder
    FROM book b WHERE ym <= 202502
),
steps AS (
    SELECT n.*, p.holder AS old_holder, p.exposure AS old_exposure, p.balance AS old_balance,
           coalesce(p.impaired, false) AS was_impaired
    FROM held n LEFT JOIN held p ON p.loan_id = n.loan_id AND p.period = n.period - 1
),
entries AS (
    SELECT holder AS owner_id, ym, if(period = 0, importe, 0) AS new_loans, exposure AS at_end,
           if(old_holder <> holder, old_exposure, 0) AS taken_over,
           if(impaired AND NOT was_impaired, balance, 0) AS lost,
           if(was_impaired AND NOT impaired, old_balance, 0) AS regained
    FROM steps
    UNION ALL BY NAME
    SELECT old_holder AS owner_id, ym, old_exposure AS at_start, if(old_holder <> holder, old_exposure, 0) AS handed_on
    FROM steps WHERE old_holder IS NOT NULL
),
totals AS (
    SELECT owner_id, ym, coalesce(sum(COLUMNS(* EXCLUDE (owner_id, ym))), 0) FROM entries GROUP BY owner_id, ym
)
SELECT owner_id, ym, o.nombrepq AS owner, at_start::DOUBLE AS opening, new_loans::DOUBLE AS originated,
       taken_over::DOUBLE AS transferred_in, handed_on::DOUBLE AS transferred_out, lost::DOUBLE AS written_off,
       regained::DOUBLE AS reinstated,
       (at_start + new_loans + taken_over + regained - handed_on - lost - at_end)::DOUBLE AS repaid,
       at_end::DOUBLE AS closing
FROM totals LEFT JOIN def_p2p o ON o.id = owner_id
