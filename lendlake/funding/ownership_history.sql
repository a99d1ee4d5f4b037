SELECT h.loan_id, h.turn, h.owner_id, h.owner, h.day AS owner_in, coalesce(later.day, DATE '2025-08-05') AS owner_out,
       greatest(owner_out - owner_in, 0)::INT AS days_held, later.turn IS NULL AS is_current
FROM hand_overs h LEFT JOIN hand_overs later ON later.loan_id = h.loan_id AND later.turn = h.turn + 1
