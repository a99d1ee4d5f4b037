SELECT loan_id, id AS log_id, status_in AS status, capital::DOUBLE AS capital, fecha_completa::DATE AS changed_on,
       (min(fecha_completa) OVER (PARTITION BY loan_id))::DATE AS first_seen,
       bool_or(status_in = 'IMP') OVER (PARTITION BY loan_id) AS ever_imp
FROM status_log
WHERE status_in IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY fecha_completa DESC, id DESC) = 1
