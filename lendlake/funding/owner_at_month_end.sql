SELECT h.loan_id, m.ym, last(h.owner_id ORDER BY turn) AS owner_id, last(h.owner ORDER BY turn) AS owner,
       count(*) FILTER (h.day - 1 >= m.month) AS hand_overs
FROM hand_overs h JOIN months m ON h.day - 1 <= m.month_end
GROUP BY h.loan_id, m.ym
