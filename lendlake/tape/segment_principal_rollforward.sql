WITH schedules AS (
    SELECT loan_id, segment, b.importe, min(fecha) AS starts_on,
           sum(CASE WHEN pagocancelacion > 0 THEN pagocancelacion
                    WHEN coalesce(importepago, 0) >= coalesce(importecuota, 0)
                    THEN coalesce(cuotacapital, 0) + coalesce(gastoapertura, 0)
                    ELSE coalesce(importepago, 0) END) AS recovered,
           lag(segment) OVER (PARTITION BY loan_id ORDER BY segment) AS replaces,
           (row_number() OVER (PARTITION BY loan_id ORDER BY segment))::INT AS segment_no,
           (count(*) OVER (PARTITION BY loan_id))::INT AS segments
    FROM installments JOIN booked b ON b.id = loan_id
    GROUP BY loan_id, segment, b.importe
),
opened AS (
    SELECT *, if(segment_no = 1, importe,
                 (SELECT last(i.capitalpendiente ORDER BY i.fecha, i.id) FROM installments i
                  WHERE i.loan_id = s.loan_id AND i.segment = s.replaces AND i.fecha <= s.starts_on
                    AND i.capitalpendiente IS NOT NULL)) AS opening
    FROM schedules s
)
SELECT loan_id, segment, segment_no, segments, opening::DOUBLE AS opening, recovered::DOUBLE AS recovered,
       if(opening > recovered, opening - recovered, 0)::DOUBLE AS remaining
FROM opened
