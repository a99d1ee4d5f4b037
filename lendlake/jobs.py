"""Registry of all batch jobs. Each job takes a SparkSession and a source, and returns a DataFrame."""

from __future__ import annotations

from lendlake.book.balances import payment_timing_balance
from lendlake.book.loans import loan_attributes, loan_eligibility, loan_risk_flags
from lendlake.book.month_end import month_end_book
from lendlake.book.portfolio import portfolio_build, reversal_balance_correction
from lendlake.book.statuses import (
    book_status_overrides,
    fully_paid_loans,
    inferred_loan_status,
    monthly_status_changes,
)
from lendlake.collateral.allocation import collateral_sale_allocation
from lendlake.collateral.recovery import (
    recovery_rate_report,
    sale_cost_collapse,
    sold_cars_by_province,
)
from lendlake.finance.aging import aging_report, vintage_pi_report
from lendlake.finance.cash import (
    daily_allocated_collections,
    daily_collections,
    full_installment_actuals,
)
from lendlake.finance.vintages import payoff_vintage, principal_vintage
from lendlake.funding.investors import (
    buy_back_candidates,
    portfolio_stratification,
    spv_report,
)
from lendlake.funding.owners import (
    owner_at_month_end,
    owner_book_rollforward,
    owner_on_payment_date,
    owner_remittance,
    ownership_history,
)
from lendlake.models.car_prices import car_sale_price_model
from lendlake.models.default_risk import default_risk_model
from lendlake.models.forecasts import (
    revenue_runoff_forecast,
    status_mix_projection,
    vintage_completion_forecast,
)
from lendlake.plans.close import month_end_close
from lendlake.plans.finance import finance_run
from lendlake.plans.payments import tape_publish
from lendlake.plans.status_pack import status_report_pack
from lendlake.quality.audits import (
    payment_audit,
    source_integrity_audit,
    tape_cash_tie_out,
)
from lendlake.quality.crm import (
    crm_discrepancies,
    crm_listing_ingest,
    crm_reconciliation,
)
from lendlake.risk.borrowers import (
    approx_paying_customers,
    borrower_concentration,
    connected_borrowers,
    extension_chains,
)
from lendlake.risk.defaults import (
    agreement_performance,
    default_vintage_curves,
    loss_given_default,
)
from lendlake.risk.delinquency import (
    approx_days_late_quantiles,
    collection_efficiency,
    delinquency_roll_rates,
)
from lendlake.risk.provisions import loss_provision
from lendlake.risk.returns import loan_realised_yield, prepayment_speed
from lendlake.status.age import status_age_pack, status_age_records
from lendlake.status.flows import (
    cpr_flow_report,
    cs_flow_report,
    imp_exit_report,
    imp_flow_report,
    llr_flow_report,
    npl_flow_report,
    status_flow_shares,
    status_transition_matrix,
)
from lendlake.status.history import (
    closed_month_restatement,
    loan_status_upsert,
    status_spell_history,
)
from lendlake.status.lookups import llr_exception_detail, status_log_lookup
from lendlake.status.stock import (
    status_stock,
    status_stock_report,
    status_streak_detail,
    status_streak_report,
)
from lendlake.tape.collections import (
    allocated_monthly_actuals,
    collections_tape,
    mexican_collections_tape,
    tape_agreement_terms,
)
from lendlake.tape.installments import (
    balance_resequencing,
    installment_facts,
    vat_carve_out,
)
from lendlake.tape.payments import (
    payment_buckets,
    principal_recovered_running,
    short_payment_rebalance,
)
from lendlake.tape.payoffs import (
    cancellation_context,
    cancellation_waterfall,
    cancellation_waterfall_mx,
    extension_allocation,
    mexican_book_payoffs,
)
from lendlake.tape.rows import loan_tape_rows, tape_book_months
from lendlake.tape.segments import live_segment_slicing, segment_principal_rollforward

JOBS = (
    collateral_sale_allocation,
    sale_cost_collapse,
    recovery_rate_report,
    sold_cars_by_province,
    status_age_records,
    status_age_pack,
    npl_flow_report,
    cpr_flow_report,
    imp_flow_report,
    llr_flow_report,
    cs_flow_report,
    status_flow_shares,
    imp_exit_report,
    status_transition_matrix,
    status_spell_history,
    loan_status_upsert,
    closed_month_restatement,
    status_log_lookup,
    llr_exception_detail,
    status_stock,
    status_stock_report,
    status_streak_report,
    status_streak_detail,
    aging_report,
    vintage_pi_report,
    daily_collections,
    daily_allocated_collections,
    full_installment_actuals,
    principal_vintage,
    payoff_vintage,
    spv_report,
    buy_back_candidates,
    portfolio_stratification,
    ownership_history,
    owner_on_payment_date,
    owner_at_month_end,
    owner_remittance,
    owner_book_rollforward,
    borrower_concentration,
    connected_borrowers,
    extension_chains,
    approx_paying_customers,
    default_vintage_curves,
    loss_given_default,
    loss_provision,
    agreement_performance,
    delinquency_roll_rates,
    collection_efficiency,
    approx_days_late_quantiles,
    prepayment_speed,
    loan_realised_yield,
    source_integrity_audit,
    payment_audit,
    tape_cash_tie_out,
    crm_listing_ingest,
    crm_discrepancies,
    crm_reconciliation,
    payment_timing_balance,
    loan_eligibility,
    loan_attributes,
    loan_risk_flags,
    month_end_book,
    portfolio_build,
    reversal_balance_correction,
    monthly_status_changes,
    inferred_loan_status,
    fully_paid_loans,
    book_status_overrides,
    collections_tape,
    allocated_monthly_actuals,
    tape_agreement_terms,
    mexican_collections_tape,
    installment_facts,
    vat_carve_out,
    balance_resequencing,
    payment_buckets,
    short_payment_rebalance,
    principal_recovered_running,
    cancellation_context,
    cancellation_waterfall,
    cancellation_waterfall_mx,
    mexican_book_payoffs,
    extension_allocation,
    loan_tape_rows,
    tape_book_months,
    live_segment_slicing,
    segment_principal_rollforward,
    car_sale_price_model,
    default_risk_model,
    revenue_runoff_forecast,
    status_mix_projection,
    vintage_completion_forecast,
    finance_run,
    tape_publish,
    status_report_pack,
    month_end_close,
)
