WITH RECURSIVE
actual AS (
    SELECT v.vintage, datediff('month', v.vintage, m.month)::INT AS period,
           (SELECT coalesce(sum(coalesce(importepago, 0) + coalesce(pagocancelacion, 0)), 0)
            FROM cuotas i JOIN booked b ON b.id = i.idcontratos
            WHERE b.vintage = v.vintage AND fechapagoefectiva <= m.month_end) AS cash, m.ym
    FROM (SELECT DISTINCT vintage FROM booked) v JOIN months m ON m.month >= v.vintage
),
factors AS (
    SELECT now.period, sum(now.cash) / sum(before.cash) AS factor
    FROM actual now JOIN actual before ON before.vintage = now.vintage AND before.period = now.period - 1
    GROUP BY now.period HAVING sum(before.cash) > 0
),
developed AS (
    SELECT vintage, period, true AS observed, cash::DOUBLE AS cumulative_cash, ym = 202507 AS grows FROM actual
    UNION ALL
    SELECT vintage, d.period + 1, false, cumulative_cash * coalesce(factor, 1), true
    FROM developed d LEFT JOIN factors f ON f.period = d.period + 1 WHERE grows AND d.period < 60
)
SELECT strftime(vintage, '%Y%m')::INT AS vintage_ym, period, observed, cumulative_cash FROM developed WHERE period <= 60
