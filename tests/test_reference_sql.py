"""Every job with a reference statement returns what DuckDB computes over the
same tables, on the small scale and on the copy with odd rows."""

import pytest
from pyspark.sql import functions as F

from skyfold.plans import corrections, cost_data, cost_insights, cost_reports, cross_account, operations, saved_answers, service_health
from skyfold.streaming import costs as cost_stream
from skyfold.streaming import health, logs, relay

from .compare import assert_same
from .conftest import tables


def rounded(job):
    """The job's result with sums of doubles rounded, as their order may vary."""
    def run(spark, folder):
        df = job(spark, folder)
        return df.select([(F.round(c, 6) + 0.0).alias(c) if kind == "double" else c for c, kind in df.dtypes])
    return run


CASES = {
    "monthly_charges": (cost_reports.monthly_charges, cost_reports.MONTHLY_CHARGES_SQL),
    "monthly_refunds": (cost_reports.monthly_refunds, cost_reports.MONTHLY_REFUNDS_SQL),
    "split_charges_refunds": (cost_reports.split_charges_refunds, cost_reports.SPLIT_CHARGES_REFUNDS_SQL),
    "monthly_net_totals": (cost_reports.monthly_net_totals, cost_reports.MONTHLY_NET_TOTALS_SQL),
    "align_monthly_refunds": (cost_reports.align_monthly_refunds, cost_reports.ALIGNED_MONTHLY_REFUNDS_SQL),
    "service_summary_with_total": (cost_reports.service_summary_with_total,
                                   cost_reports.SERVICE_SUMMARY_WITH_TOTAL_SQL),
    "cost_kpis": (cost_reports.cost_kpis, cost_reports.COST_KPIS_SQL),
    "account_kpis": (cost_reports.account_kpis, cost_reports.ACCOUNT_KPIS_SQL),
    "org_cost_report": (cost_reports.org_cost_report, cost_reports.ORG_COST_REPORT_SQL),
    "account_cost_reports": (cost_reports.account_cost_reports, cost_reports.ACCOUNT_COST_REPORTS_SQL),
    "write_partitioned_report": (cost_reports.write_partitioned_report, cost_reports.WRITTEN_ORG_REPORT_SQL),
    "top_services_with_others": (cost_reports.top_services_with_others, cost_reports.TOP_SERVICES_WITH_OTHERS_SQL),
    "rank_categories": (cost_reports.rank_categories, cost_reports.RANK_CATEGORIES_SQL),
    "stacked_offsets": (cost_reports.stacked_offsets, cost_reports.STACKED_OFFSETS_SQL),
    "currency_labels": (cost_reports.currency_labels, cost_reports.CURRENCY_LABELS_SQL),
    "month_labels": (cost_reports.month_labels_of_usage, cost_reports.MONTH_LABELS_SQL),
    "monthly_chart_series": (cost_reports.monthly_chart_series, cost_reports.MONTHLY_CHART_SERIES_SQL),
    "monthly_cost_by_account_service": (cross_account.monthly_cost_by_account_service,
                                        cross_account.MONTHLY_COST_BY_ACCOUNT_SERVICE_SQL),
    "cross_account_cost_report": (cross_account.cross_account_cost_report, cross_account.CROSS_ACCOUNT_REPORT_SQL),
    "account_top_services": (cross_account.account_top_services, cross_account.ACCOUNT_TOP_SERVICES_SQL),
    "top_services": (cross_account.top_services, cross_account.TOP_SERVICES_SQL),
    "top_service_shares": (cross_account.top_service_shares, cross_account.TOP_SERVICE_SHARES_SQL),
    "rank_accounts": (cross_account.rank_accounts, cross_account.RANK_ACCOUNTS_SQL),
    "portfolio_kpis": (cross_account.portfolio_kpis, cross_account.PORTFOLIO_KPIS_SQL),
    "significant_segments": (cross_account.significant_segments, cross_account.SIGNIFICANT_SEGMENTS_SQL),
    "distinct_accounts": (cross_account.distinct_accounts, cross_account.DISTINCT_ACCOUNTS_SQL),
    "account_directory": (cross_account.account_directory_job, cross_account.ACCOUNT_DIRECTORY_SQL),
    "cost_lines_curation": (cost_data.cost_lines_curation, cost_data.CURATED_LINES_SQL),
    "cost_response_ingest": (cost_data.cost_response_ingest, cost_data.FLAT_COST_RESPONSES_SQL),
    "curated_period_reports": (corrections.curated_period_reports, corrections.CURATED_PERIOD_REPORTS_SQL),
    "report_corrections": (corrections.report_corrections, corrections.REPORT_CORRECTIONS_SQL),
    "project_chargeback": (cost_insights.project_chargeback, cost_insights.PROJECT_CHARGEBACK_SQL),
    "daily_cost_spikes": (cost_insights.daily_cost_spikes, cost_insights.DAILY_COST_SPIKES_SQL),
    "monthly_cost_changes": (rounded(cost_insights.monthly_cost_changes), cost_insights.MONTHLY_COST_CHANGES_SQL),
    "untagged_resources": (cost_insights.untagged_resources, cost_insights.UNTAGGED_RESOURCES_SQL),
    "single_account_report": (cost_reports.single_account_report, cost_reports.SINGLE_ACCOUNT_REPORT_SQL),
    "saved_answers_account_report": (saved_answers.saved_answers_account_report, saved_answers.SAVED_ANSWERS_ACCOUNT_REPORT_SQL),
    "saved_answers_history": (saved_answers.saved_answers_history, saved_answers.SAVED_ANSWERS_HISTORY_SQL),
    "log_error_digest": (service_health.log_error_digest, service_health.LOG_ERROR_DIGEST_SQL),
    "deployed_versions": (service_health.deployed_versions, service_health.DEPLOYED_VERSIONS_SQL),
    "peak_connections": (service_health.peak_connections, service_health.PEAK_CONNECTIONS_SQL),
    "cost_export_quality": (cost_data.cost_export_quality, cost_data.EXPORT_QUALITY_SQL),
    "cost_as_of_snapshot": (cost_data.cost_as_of_snapshot, cost_data.AS_OF_SNAPSHOT_SQL),
    "cost_by_project_tag": (cost_data.cost_by_project_tag, cost_data.COST_BY_PROJECT_TAG_SQL),
    "report_locations": (cost_data.report_locations_job, cost_data.REPORT_LOCATIONS_SQL),
    "cost_lines_stream_monthly": (cost_stream.cost_lines_stream_monthly, cost_stream.MONTHLY_CURRENT_COST_SQL),
    "stacks_by_tag": (operations.stacks_by_tag, operations.STACKS_BY_TAG_SQL),
    "running_instances_by_tag": (operations.running_instances_by_tag, operations.RUNNING_INSTANCES_BY_TAG_SQL),
    "https_listeners_by_tag": (operations.https_listeners_by_tag, operations.HTTPS_LISTENERS_BY_TAG_SQL),
    "resolve_stack_outputs": (operations.resolve_stack_outputs, operations.RESOLVE_STACK_OUTPUTS_SQL),
    "resource_root_stack": (operations.resource_root_stack, operations.RESOURCE_ROOT_STACK_SQL),
    "deploy_request_expansion": (operations.deploy_request_expansion, operations.DEPLOY_REQUEST_EXPANSION_SQL),
    "validate_required_fields": (operations.validate_required_fields, operations.VALIDATE_REQUIRED_FIELDS_SQL),
    "explode_json_parameters": (operations.explode_json_parameters, operations.EXPLODE_JSON_PARAMETERS_SQL),
    "ci_build_dispatch": (operations.ci_build_dispatch, operations.CI_BUILD_DISPATCH_SQL),
    "filter_webhook_events": (operations.filter_webhook_events, operations.FILTER_WEBHOOK_EVENTS_SQL),
    "image_lifecycle_expiry": (operations.image_lifecycle_expiry, operations.IMAGE_LIFECYCLE_EXPIRY_SQL),
    "apply_ip_allowlist": (operations.apply_ip_allowlist, operations.APPLY_IP_ALLOWLIST_SQL),
    "route_requests": (operations.route_requests, operations.ROUTE_REQUESTS_SQL),
    "request_object_keys": (operations.request_object_keys, operations.REQUEST_OBJECT_KEYS_SQL),
    "classify_content_types": (operations.classify_content_types, operations.CLASSIFY_CONTENT_TYPES_SQL),
    "file_download_service": (operations.file_download_service, operations.FILE_DOWNLOAD_SERVICE_SQL),
    "download_outcomes_hourly": (operations.download_outcomes_hourly, operations.DOWNLOAD_OUTCOMES_HOURLY_SQL),
    "log_retention": (operations.log_retention, operations.LOG_RETENTION_SQL),
    "log_tail_stream": (logs.log_tail_stream, logs.LOG_TAIL_SQL),
    "consume_messages": (relay.consume_messages, relay.CONSUMED_MESSAGES_SQL),
    "chat_message_stream": (relay.chat_message_stream, relay.CHAT_RECORDS_SQL),
    "connection_events": (relay.connection_events, relay.SYSTEM_RECORDS_SQL),
    "socket_sessions": (relay.socket_sessions, relay.SOCKET_SESSIONS_SQL),
    "target_health_stream": (health.target_health_stream, health.HEALTH_CHANGES_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = tables(scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["monthly_charges", "org_cost_report", "month_labels", "cost_export_quality",
                                  "cost_as_of_snapshot", "cross_account_cost_report"])
def test_results_do_not_depend_on_the_session_time_zone(spark, name):
    job, sql = CASES[name]
    folder = tables("odd")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(job(spark, folder), folder, sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
