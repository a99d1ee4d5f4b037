-- Amounts are in cents until the last step.
WITH payoffs AS (
    SELECT i.*, principal_owed, fee_owed, greatest(fechapagoefectiva - fecha, 0) AS elapsed,
           (SELECT min(n.fecha) FROM cuotas_mx n WHERE n.idcontratos = d.id AND n.fecha > i.fecha) - fecha AS period
    FROM cuotas_mx i JOIN mexican_debts d ON d.id = i.idcontratos
    WHERE pagocancelacion > 0
),
covered AS (
    SELECT *, 100 * pagocancelacion AS cash,
           coalesce(round_even((100 * greatest(cuotaservicios, 0))::BIGINT
                               * (elapsed + if(elapsed > period, period, 0)) / period, 0), 0) AS services_owed,
           least(cash, principal_owed) AS to_principal,
           least(cash - to_principal, fee_owed) AS to_fee,
           least(cash - to_principal - to_fee, round(to_fee * 0.16)) AS to_vat,
           cash - to_principal - to_fee - to_vat AS after_debt
    FROM payoffs
),
served AS (
    SELECT *, least(after_debt, services_owed) AS to_services,
           least(after_debt - to_services, round(to_services * 0.16)) AS to_services_vat,
           after_debt - to_services - to_services_vat AS rest
    FROM covered
)
SELECT id AS installment_id, idcontratos AS loan_id, cash / 100 AS prepayment,
       coalesce(elapsed / period, 0) AS accrual, to_principal / 100 AS principal, to_fee / 100 AS origination_fee,
       to_vat / 100 AS fee_vat, to_services / 100 AS service_fee, to_services_vat / 100 AS service_fee_vat,
       round(rest / 1.16) / 100 AS interest, (rest - round(rest / 1.16)) / 100 AS interest_vat,
       cash <= principal_owed + 1.16 * fee_owed AS warning
FROM served
