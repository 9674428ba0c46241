"""Catalog of the jobs available from the CLI, grouped by area."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from garimpo.models import clusters, forecast, registry, sales
from garimpo.plans.market import country, estimates, region, scenarios, sectors, trends
from garimpo.plans.monthly import publishing, refresh, tables
from garimpo.plans.network import groups, identities, ownership
from garimpo.plans.quality import audits, duplicates, reconciliation, validation
from garimpo.plans.sales import outcomes, outreach, targeting
from garimpo.plans.upkeep import companies, establishments, exports, running_totals
from garimpo.streaming import alerts, ingest, live_counts

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "Monthly run": (
        tables.extract_region,
        tables.sector_counts,
        tables.prepare_companies,
        tables.prepare_registry_dump,
        tables.score_companies,
        tables.qualified_leads,
        tables.tam_by_municipality,
        tables.clean_sector_counts,
        tables.sector_ranking,
        publishing.publish_marts,
        publishing.publish_aggregates,
        refresh.refresh_marts,
        refresh.refresh_restart,
    ),
    "Quality": (
        validation.validation_report,
        validation.validate_outputs,
        validation.segment_share_by_municipality,
        audits.cleaning_audit,
        audits.extraction_funnel,
        audits.registry_integrity_audit,
        audits.registry_column_profile,
        reconciliation.municipality_code_crosswalk,
        reconciliation.postcode_range_check,
        reconciliation.official_count_reconciliation,
        reconciliation.dump_registry_reconciliation,
        duplicates.similar_company_names,
    ),
    "Market": (
        region.companies_by_municipality,
        region.segment_summary,
        region.score_label_distribution,
        region.executive_totals,
        region.companies_by_size,
        region.tam_by_sector,
        region.score_dashboard_cube,
        country.national_tam_rollup,
        country.expansion_candidates,
        sectors.sector_enrichment,
        sectors.top_sectors,
        sectors.employment_balance,
        sectors.sector_specialisation,
        sectors.activity_pairs,
        trends.openings_by_year,
        trends.cohort_survival,
        trends.monthly_openings_closures,
        scenarios.capital_threshold_scenarios,
        scenarios.score_cut_sensitivity,
        estimates.approx_distinct_partners,
        estimates.approx_capital_quantiles,
        estimates.approx_frequent_emails,
    ),
    "Sales": (
        targeting.neighbourhood_hotspots,
        targeting.top_hot_leads,
        targeting.secondary_activity_leads,
        targeting.branch_footprint,
        targeting.leads_in_growing_sectors,
        targeting.lookalike_leads,
        outreach.lead_contact_quality,
        outreach.open_leads,
        outreach.campaign_sample,
        outcomes.ltv_from_contracts,
        outcomes.score_conversion_lift,
    ),
    "Company network": (
        groups.economic_groups,
        groups.resolved_economic_groups,
        groups.group_market_value,
        groups.referral_distance,
        ownership.ultimate_owners,
        ownership.holding_portfolio_value,
        identities.resolve_partner_identities,
        identities.corrected_partner_counts,
    ),
    "Registry upkeep": (
        companies.load_company_files,
        companies.merge_company_releases,
        exports.csv_export_round_trip,
        exports.store_registry_by_state,
        establishments.upsert_establishments,
        establishments.establishment_history,
        establishments.lead_changes,
        establishments.monthly_active_snapshots,
        running_totals.tam_incremental_update,
    ),
    "Streams": (
        ingest.stream_company_files,
        live_counts.stream_sector_counts,
        live_counts.stream_employment_balance,
        alerts.stream_new_leads,
        alerts.stream_status_alerts,
        alerts.stream_change_follow_up,
    ),
    "Models": (
        sales.fit_score_weights,
        sales.conversion_model,
        sales.conversion_chances,
        sales.contract_value_model,
        registry.closure_risk_model,
        registry.size_class_model,
        registry.sector_from_name,
        clusters.company_clusters,
        forecast.openings_forecast,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
