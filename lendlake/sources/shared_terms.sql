-- Terms that the SQL specifications share, under the default policy.
WITH
booked AS (
    SELECT *, date_trunc('month', fechabanco)::DATE AS vintage
    FROM contratos
    WHERE idproductos IN (3, 13, 14) AND estado <> 2 AND fechabanco >= DATE '2017-01-01'
),
months AS (
    SELECT m::DATE AS month, last_day(m::DATE) AS month_end, strftime(m, '%Y%m')::INT AS ym
    FROM generate_series(DATE '2000-01-01', DATE '2025-07-01', INTERVAL 1 MONTH) AS series(m)
),
installments AS (
    SELECT idcontratos AS loan_id, -1::BIGINT AS segment, * EXCLUDE (idcontratos) FROM cuotas
    UNION ALL BY NAME
    SELECT a.idcontratos AS loan_id, a.id AS segment, i.* EXCLUDE (idcontratos)
    FROM cuotas_acuerdos i JOIN contratos_acuerdos a ON a.id = i.idcontratos
    WHERE a.estado <> 2
),
-- The instalments of booked loans that fall in the stretch in which their schedule was live.
live_installments AS (
    WITH numbered AS (
        SELECT *, (row_number() OVER (PARTITION BY loan_id ORDER BY fecha, segment, id))::INT AS row_no
        FROM installments WHERE loan_id IN (SELECT id FROM booked)
    ),
    segments AS (
        SELECT loan_id, segment, max(if(fechapagoefectiva IS NULL, 0, row_no)) AS paid,
               lead(min(row_no)) OVER (PARTITION BY loan_id ORDER BY segment) AS next_first
        FROM numbered GROUP BY loan_id, segment
    ),
    neighbours AS (
        SELECT *, lag(paid) OVER loan AS previous_paid, lag(paid < next_first) OVER loan AS previous_clean
        FROM segments WINDOW loan AS (PARTITION BY loan_id ORDER BY segment)
    )
    SELECT numbered.*
    FROM numbered JOIN neighbours USING (loan_id, segment)
    WHERE CASE WHEN next_first IS NULL THEN row_no >= coalesce(previous_paid, 0)
               WHEN paid < next_first THEN row_no <= next_first
               WHEN previous_clean IS NOT FALSE THEN row_no <= paid
               ELSE row_no BETWEEN previous_paid + 1 AND next_first END
),
-- Ordinary payments, with the sign that their components count with.
payments AS (
    SELECT *, sign(importepago) AS direction,
           coalesce(cuota_intereses_iva, 0) + coalesce(cuotaserviciosiva, 0)
               + coalesce(cuota_gastoapertura_iva, 0) AS vat
    FROM installments
    WHERE estado IN ('0', '1') AND importepago <> 0
),
status_log AS (
    SELECT l.id, l.id_contrato AS loan_id, l.fecha, l.fecha_completa, l.capitalpendiente AS capital,
           l.nuevo_estadov2 AS code, entered.statusen AS status_in, departed.statusen AS status_out,
           strftime(l.fecha_completa, '%Y%m')::INT AS recorded_ym
    FROM (SELECT DISTINCT * FROM logs_contratos) l
    LEFT JOIN contratosestados entered ON entered.codigo_estado = l.nuevo_estadov2
    LEFT JOIN contratosestados departed ON departed.codigo_estado = l.estado_anteriorv2
),
extended_loans AS (
    SELECT DISTINCT id_contrato AS loan_id FROM logs_contratos WHERE nuevo_estadov2 = 'C33'
),
-- The booked Mexican loans that were never extended, with the principal and fee that they still owe, in cents.
mexican_debts AS (
    SELECT b.id, b.fechabanco,
           100 * greatest(coalesce(b.importe, 0) - coalesce(b.comisionapertura, 0)
                          - coalesce(sum(sign(importepago) * cuotacapital), 0), 0) AS principal_owed,
           100 * greatest(coalesce(b.comisionapertura, 0)
                          - coalesce(sum(sign(importepago) * gastoapertura), 0), 0) AS fee_owed
    FROM contratos_mx b LEFT JOIN cuotas_mx p ON p.idcontratos = b.id AND p.estado IN ('0', '1')
    WHERE idproductos IN (3, 13, 14) AND b.estado <> 2 AND fechabanco >= DATE '2017-01-01'
      AND b.id NOT IN (SELECT id_contrato FROM logs_contratos_mx WHERE nuevo_estadov2 = 'C33')
    GROUP BY b.id, b.fechabanco, b.importe, b.comisionapertura
),
write_offs AS (
    SELECT loan_id, fecha AS default_date, coalesce(capital, 0) AS exposure
    FROM status_log
    WHERE status_in = 'IMP' AND fecha IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY fecha, id) = 1
),
logged_status AS (
    SELECT l.loan_id, m.ym, l.status_in AS status
    FROM status_log l JOIN months m ON l.fecha <= m.month_end
    WHERE l.status_in IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY l.loan_id, m.ym ORDER BY last_day(l.fecha) DESC, l.fecha_completa DESC, l.id DESC) = 1
),
loan_months AS (
    SELECT b.id AS loan_id, m.*, b.importe, datediff('month', b.vintage, m.month)::INT AS period
    FROM booked b JOIN months m ON m.month >= b.vintage
),
book AS (
    SELECT * EXCLUDE (logged), if(logged = 'PL' AND balance = 0, 'Amortized', logged) AS status
    FROM (
        SELECT m.*, coalesce(s.status, 'PL') AS logged,
               if(s.status IN ('Amortized', 'CS'), 0, coalesce(
                   (SELECT min(i.capitalpendiente) FROM installments i
                    WHERE i.loan_id = m.loan_id AND i.fechapagoefectiva <= m.month_end),
                   m.importe, 0)) AS balance
        FROM loan_months m LEFT JOIN logged_status s USING (loan_id, ym)
    )
),
-- The months of the status reports, each with its log rows.
monthly_moves AS (
    SELECT m.ym, m.month, l.* EXCLUDE (capital), coalesce(l.capital, 0) AS capital
    FROM months m LEFT JOIN status_log l ON l.recorded_ym = m.ym
    WHERE m.ym >= 202101
),
reserve_pairs AS (
    SELECT a.id AS first_log_id, b.id AS second_log_id, a.loan_id, a.recorded_ym AS ym, a.capital
    FROM status_log a JOIN status_log b USING (loan_id, recorded_ym)
    WHERE a.status_out = 'IMP' AND a.status_in = 'NPL' AND b.status_out = 'NPL' AND b.status_in = 'LLR'
),
reserve_exceptions AS (
    SELECT ym, count(DISTINCT loan_id) AS exception_cases, coalesce(sum(capital), 0) AS exception_capital
    FROM months LEFT JOIN reserve_pairs USING (ym)
    GROUP BY ym
),
hand_overs AS (
    SELECT id_contrato AS loan_id, fecha_entrada::DATE AS day, p2p_nuevo AS owner_id, o.nombrepq AS owner,
           row_number() OVER (PARTITION BY id_contrato ORDER BY fecha_entrada, p2p_nuevo NULLS LAST) AS turn
    FROM (SELECT DISTINCT * FROM logs_p2p WHERE fecha_entrada IS NOT NULL) h
    LEFT JOIN def_p2p o ON o.id = h.p2p_nuevo
),
-- Car sales with a known customer, once for each selling expense.
sale_expenses AS (
    SELECT s.*, strftime(s.fechaalta, '%Y%m')::INT AS ym, c.idtipo, c.categoria, c.importe AS cost
    FROM coches_vendidos s JOIN coches_vendidos_costes c ON c.idcoches_vendidos = s.id
    WHERE s.fechaalta IS NOT NULL AND s.idclientes IN (SELECT id FROM clientes)
      AND c.tipo IS NOT NULL AND c.idtipo NOT IN (9, 10)
),
crm_lines AS (
    SELECT archivo, periodo, numero, entra, count(*) AS copies,
           list_filter(regexp_split_to_array(upper(archivo), '[^\pL\pN_]+'),
                       lambda word: word IN ('APL', 'CPL', 'NPL', 'CPR', 'CPS', 'CS', 'LLR'))[1] AS status,
           CASE WHEN regexp_full_match(periodo, '[0-9]{6}(\.0)?') AND periodo[5:6] BETWEEN '01' AND '12'
                THEN periodo[1:6]::INT END AS ym,
           abs(numero) AS loan_id,
           CASE WHEN regexp_full_match(entra[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND entra[1:4] <> '0000'
                THEN try_cast(entra[1:10] AS DATE) END AS entered_on
    FROM crm_listados
    GROUP BY archivo, periodo, numero, entra
),
-- Each reconciled month, status and loan, once for each side that has it.
crm_and_book AS (
    SELECT * FROM (
        SELECT ym, status, loan_id, 'crm' AS side FROM crm_lines JOIN months USING (ym)
        WHERE loan_id IS NOT NULL AND entered_on <= month_end
        UNION
        SELECT ym, if(status IN ('PL', 'RPL', 'CPL'), 'APL', status), loan_id, 'book'
        FROM loan_months JOIN logged_status USING (loan_id, ym)
    )
    WHERE ym >= 202504 AND status IN ('APL', 'NPL', 'CPR', 'CPS', 'CS', 'LLR')
),
delinquency_buckets(bucket, from_day, to_day) AS (
    VALUES ('Current', -9999999, 5), ('1-30d', 6, 30), ('31-60d', 31, 60), ('61-90d', 61, 90),
           ('91-120d', 91, 120), ('121-150d', 121, 150), ('151-180d', 151, 180), ('>180d', 181, 9999999)
),
age_buckets(bucket, from_day, to_day) AS (
    VALUES ('0-29', 0, 29), ('30-59', 30, 59), ('60-89', 60, 89), ('90-119', 90, 119),
           ('120-149', 120, 149), ('150-179', 150, 179), ('180+', 180, 9999999)
)
