WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY fecha_completa, id) AS place,
           place - row_number() OVER (PARTITION BY loan_id, status_in ORDER BY fecha_completa, id) AS island
    FROM status_log WHERE status_in IS NOT NULL
),
spells AS (
    SELECT loan_id, status_in AS status, min(place) AS opens, min(fecha_completa)::DATE AS valid_from,
           count(*) AS changes,
           (first(capital ORDER BY place) FILTER (capital IS NOT NULL))::DOUBLE AS opening_capital
    FROM numbered GROUP BY loan_id, status_in, island
)
SELECT loan_id, (row_number() OVER loan)::INT AS spell_no, status, valid_from, lead(valid_from) OVER loan AS valid_to,
       lead(status) OVER loan AS next_status, (valid_to - valid_from)::INT AS days, changes, opening_capital
FROM spells
WINDOW loan AS (PARTITION BY loan_id ORDER BY opens)
