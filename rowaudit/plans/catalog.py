"""Every report and job of the library by name, each a function of ``(spark, tables_dir)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rowaudit.plans import (alerts, audit, checks, corrections, expectations, incremental, layers, payroll, records,
                            shared, synth, uploads)
from rowaudit.streaming import jobs as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    "duplicate_record_ids": checks.duplicate_record_ids,
    "missing_required_fields": checks.missing_required_fields,
    "hours_out_of_range": checks.hours_out_of_range,
    "rate_below_minimum": checks.rate_below_minimum,
    "pay_reconciliation_mismatch": checks.pay_reconciliation_mismatch,
    "approved_before_submitted": checks.approved_before_submitted,
    "invalid_campus_codes": checks.invalid_campus_codes,
    "invalid_pay_status": checks.invalid_pay_status,
    "pay_reconciles_flag": checks.pay_reconciles_flag,
    "approval_sequence_flag": checks.approval_sequence_flag,
    "defect_rollup": checks.defect_rollup,
    "ranked_defects": checks.ranked_defects,
    "findings_digest": checks.findings_digest,
    "row_defect_labels": checks.row_defect_labels,
    "clean_timesheets": checks.clean_timesheets,
    "quarantine_blockers": checks.quarantine_blockers,
    "defect_rates_by_campus": checks.defect_rates_by_campus,
    "defect_rates_by_supervisor": checks.defect_rates_by_supervisor,
    "defect_trend_by_month": checks.defect_trend_by_month,
    "not_null_expectation_counts": expectations.not_null_expectation_counts,
    "unique_expectation_counts": expectations.unique_expectation_counts,
    "between_expectation_counts": expectations.between_expectation_counts,
    "in_set_expectation_counts": expectations.in_set_expectation_counts,
    "expectation_metrics": expectations.expectation_metrics,
    "mostly_verdicts": expectations.mostly_verdicts,
    "unexpected_samples": expectations.unexpected_samples,
    "unexpected_value_counts": expectations.unexpected_value_counts,
    "validate_suite": expectations.validate_suite,
    "expectation_failure_rows": expectations.expectation_failure_rows,
    "expectation_summary": expectations.expectation_summary,
    "write_suite_results_json": expectations.write_suite_results_json,
    "expectation_audit_run": expectations.expectation_audit_run,
    "validate_by_upload": expectations.validate_by_upload,
    "dedup_timesheets": records.dedup_timesheets,
    "conflicting_duplicates": records.conflicting_duplicates,
    "duplicate_pay_exposure": records.duplicate_pay_exposure,
    "resubmitted_periods": records.resubmitted_periods,
    "resubmission_chains": records.resubmission_chains,
    "self_approved_timesheets": records.self_approved_timesheets,
    "suite_failure_alerts": alerts.suite_failure_alerts,
    "suite_history_run": alerts.suite_history_run,
    "full_findings_report": audit.full_findings_report,
    "check_layer_differences": layers.check_layer_differences,
    "correction_effects_run": corrections.correction_effects_run,
    "payroll_register_run": payroll.payroll_register_run,
    "defect_rates_by_sending_site": uploads.defect_rates_by_sending_site,
    "employee_period_hours_over_cap": records.employee_period_hours_over_cap,
    "current_roster": records.current_roster,
    "roster_dates_out_of_order": records.roster_dates_out_of_order,
    "timesheet_after_termination": records.timesheet_after_termination,
    "orphan_employee_ids": records.orphan_employee_ids,
    "roster_name_mismatch": records.roster_name_mismatch,
    "column_profile": records.column_profile,
    "approx_distinct_profile": records.approx_distinct_profile,
    "approx_hours_quantiles": records.approx_hours_quantiles,
    "top_values_per_column": records.top_values_per_column,
    "approval_latency_stats": records.approval_latency_stats,
    "pay_shortfall_by_campus": records.pay_shortfall_by_campus,
    "hours_outliers_per_employee": records.hours_outliers_per_employee,
    "near_miss_categories": records.near_miss_categories,
    "read_upload_csv": uploads.read_upload_csv,
    "normalize_timesheet_fields": uploads.normalize_timesheet_fields,
    "upload_rejections": uploads.upload_rejections,
    "upload_reconciliation": uploads.upload_reconciliation,
    "schema_drift_report": uploads.schema_drift_report,
    "load_audit": uploads.load_audit,
    "timesheet_upload_ingest": uploads.timesheet_upload_ingest,
    "sql_audit_run": audit.sql_audit_run,
    "full_audit_run": audit.full_audit_run,
    "overwrite_load_timesheets": audit.overwrite_load_timesheets,
    "campus_lookup_table": audit.campus_lookup_table,
    "export_timesheets_csv": audit.export_timesheets_csv,
    "incremental_upsert": incremental.incremental_upsert,
    "resumable_upload_validation": incremental.resumable_upload_validation,
    "lineitem_key_uniqueness": shared.lineitem_key_uniqueness,
    "lineitem_quantity_cap": shared.lineitem_quantity_cap,
    "customer_negative_balance": shared.customer_negative_balance,
    "lineitem_price_reconcile": shared.lineitem_price_reconcile,
    "shipped_before_ordered": shared.shipped_before_ordered,
    "orders_without_lines": shared.orders_without_lines,
    "event_type_validity": shared.event_type_validity,
    "generate_timesheets": synth.generate_timesheets,
    "inject_defects": synth.inject_defects,
    "inject_duplicates": synth.inject_duplicates,
    "planted_defect_recovery": synth.planted_defect_recovery,
    "scaled_defect_injection": synth.scaled_defect_injection,
    "streaming_upload_ingest": streaming.streaming_upload_ingest,
    "streaming_check_counts": streaming.streaming_check_counts,
    "streaming_late_loads": streaming.streaming_late_loads,
    "duplicate_clusters": records.duplicate_clusters,
    "rejection_risk_model": records.rejection_risk_model,
    "rate_off_roster": records.rate_off_roster,
    "defect_rates_by_upload": checks.defect_rates_by_upload,
}
