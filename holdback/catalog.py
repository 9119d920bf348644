"""Registry of the jobs available from the CLI, keyed by name."""

import inspect

from holdback.analytics import (
    anomalies,
    classifiers,
    estimates,
    forecast,
    rollups,
    segments,
    trends,
)
from holdback.controls import (
    audit,
    balances,
    master_data,
    parties,
    reconciliation,
    settlement,
    splitting,
    vendors,
    vouchers,
)
from holdback.filing import annual, remittance, returns
from holdback.maintenance import load, rebuild, register
from holdback.plans import (
    close,
    detail,
    package,
    payables,
    payables_inbox,
    steps,
    summary,
)
from holdback.streaming.inbox import PayablesInbox
from holdback.streaming.reports import (
    DailyWithholding,
    LiveDetail,
    LiveSummary,
    MovementIngest,
    PartyLatestState,
)
from holdback.streaming.vouchers import DoublePostingAlerts, VoucherTaxMatch

BATCH_JOBS = {
    job.__name__: job
    for job in (
        close.monthly_close,
        close.monthly_close_workbooks,
        close.detail_csv_export,
        close.close_backfill,
        close.close_backfill_resume,
        package.close_package,
        summary.company_summary,
        summary.company_merges_in_order,
        detail.withholding_detail,
        detail.detail_all_periods,
        detail.enriched_movements,
        payables.payables_detail,
        payables.combined_detail,
        payables.payables_line_status,
        payables.payables_party_types,
        payables_inbox.payables_workbook_report,
        payables_inbox.select_payables_files,
        payables_inbox.payables_workbook_lines,
        payables_inbox.payables_workbook_validation,
        returns.tax_return_lines,
        returns.withholding_subtotals,
        returns.detail_amendments,
        returns.rounding_allocation,
        returns.excess_credit_carryforward,
        remittance.remittance_entries,
        annual.withholding_certificates,
        annual.annual_party_report,
        reconciliation.summary_detail_reconciliation,
        reconciliation.summary_detail_bridge,
        reconciliation.payables_ledger_reconciliation,
        reconciliation.detail_exclusion_funnel,
        balances.balance_rollforward_breaks,
        balances.balance_continuity_breaks,
        balances.dormant_balances,
        balances.parent_balance_double_counts,
        balances.repeated_balance_keys,
        vouchers.unbalanced_vouchers,
        vouchers.voucher_rate_check,
        vouchers.payments_without_withholding,
        vouchers.late_postings,
        splitting.split_invoices,
        settlement.reversal_pairs,
        settlement.unremitted_tax_ageing,
        settlement.remittance_shortfalls,
        audit.withholding_outliers,
        audit.first_digit_deviations,
        audit.monetary_unit_sample,
        audit.audit_sample_per_company,
        master_data.unruled_accounts,
        master_data.orphan_references,
        master_data.ledger_column_profile,
        vendors.duplicate_payables_invoices,
        vendors.unmatched_vendor_candidates,
        parties.party_tax_id_conflicts,
        parties.party_identity_clusters,
        parties.untyped_party_worklist,
        parties.tax_id_check_digits,
        load.movements_validated_load,
        rebuild.rebuild_monthly_balances,
        register.party_register_upsert,
        register.party_history,
        rollups.trial_balance_by_level,
        rollups.company_group_balances,
        trends.top_parties_by_concept,
        trends.withholding_trend,
        trends.withholding_by_type_as_of,
        estimates.approx_distinct_parties,
        estimates.approx_withholding_quantiles,
        estimates.approx_frequent_parties,
        classifiers.party_type_classifier,
        classifiers.concept_from_memo,
        forecast.withholding_forecast,
        segments.company_segments,
        anomalies.posting_anomaly_scores,
    )
}

STREAM_JOBS = {
    job.name: job
    for job in (
        MovementIngest,
        LiveDetail,
        LiveSummary,
        DailyWithholding,
        PayablesInbox,
        PartyLatestState,
        VoucherTaxMatch,
        DoublePostingAlerts,
    )
}

STEPS = {
    name: step
    for name, step in inspect.getmembers(steps, inspect.isfunction)
    if step.__module__ == steps.__name__ and not name.startswith("_")
}
