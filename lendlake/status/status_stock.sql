WITH sets(status_set, members) AS (
    VALUES ('PL', ['PL']), ('NPL', ['NPL']), ('CPR', ['CPR']), ('CPS', ['CPS']), ('IMP', ['IMP']), ('CS', ['CS']),
           ('LLR', ['LLR']), ('APL', ['PL', 'RPL', 'CPL']),
           ('TOTAL', ['PL', 'RPL', 'CPL', 'NPL', 'CPR', 'CPS', 'LLR']),
           ('MASTER', ['PL', 'RPL', 'CPL', 'NPL', 'CPR', 'CPS', 'LLR', 'IMP'])
)
SELECT status_set, ym, count(*) AS loans, sum(balance)::DOUBLE AS capital
FROM book JOIN sets ON list_contains(members, status)
GROUP BY status_set, ym
