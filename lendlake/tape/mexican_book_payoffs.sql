-- Amounts are in cents until the last step.
WITH closed AS (
    SELECT i.*, coalesce((SELECT max(e.fecha) FROM cuotas_mx e WHERE e.idcontratos = b.id AND e.fecha < i.fecha),
                         b.fechabanco) AS starts_on
    FROM cuotas_mx i JOIN mexican_debts b ON b.id = i.idcontratos
    WHERE (i.estado = '5' OR pagocancelacion > 0) AND cuotaservicios > 0
),
accrued AS (
    SELECT idcontratos, fechapagoefectiva,
           sum(CASE WHEN fechapagoefectiva >= fecha THEN 100 * cuotaservicios
                    WHEN fechapagoefectiva <= starts_on THEN 0
                    ELSE round_even((100 * cuotaservicios)::BIGINT * (fechapagoefectiva - starts_on)
                        / (fecha - starts_on), 0)
               END)::BIGINT AS services
    FROM closed GROUP BY 1, 2
),
covered AS (
    SELECT i.*, 100 * pagocancelacion AS cash, least(cash, principal_owed) AS to_principal,
           least(cash - to_principal, fee_owed) AS to_fee,
           least(cash - to_principal - to_fee, round(to_fee * 0.16)) AS to_vat,
           least(cash - to_principal - to_fee - to_vat, round(coalesce(services, 0) * 1.16)) AS to_services,
           cash - to_principal - to_fee - to_vat - to_services AS to_interest,
           greatest(principal_owed + fee_owed + round(fee_owed * 0.16) - cash, 0) AS lacking
    FROM cuotas_mx i JOIN mexican_debts d ON d.id = i.idcontratos
    LEFT JOIN accrued USING (idcontratos, fechapagoefectiva)
    WHERE pagocancelacion > 0
)
SELECT id AS installment_id, idcontratos AS loan_id, fechapagoefectiva AS pay_date, cash / 100 AS prepayment,
       to_principal / 100 AS principal, to_fee / 100 AS origination_fee, to_vat / 100 AS fee_vat,
       round(to_services / 1.16) / 100 AS service_fee, round(0.16 * to_services / 1.16) / 100 AS service_vat,
       round(to_interest / 1.16) / 100 AS interest, round(0.16 * to_interest / 1.16) / 100 AS interest_vat,
       lacking / 100 AS shortfall, lacking > 0 AS warning
FROM covered
