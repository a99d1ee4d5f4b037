SELECT title, ym, position,
       if(position = 1, NULL, count(*) FILTER (status_in = title)) AS in_cases,
       if(position = 1, NULL, count(*) FILTER (status_out = title)) AS out_cases
FROM (
    SELECT *, unnest(['TOTAL ACCUMULATED BY STATUS', 'NPL', 'CPR', 'IMP', 'CS', 'LLR']) AS title,
           unnest([1, 2, 3, 4, 5, 6]) AS position
    FROM monthly_moves
)
GROUP BY title, ym, position
