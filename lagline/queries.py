"""Re-exports of all jobs and reports. Each takes `(spark, data_dir)` and returns a DataFrame."""

from lagline.analyses.attribution import attribute_illnesses_to_foods
from lagline.analyses.distributions import (
    approx_lag_quantiles,
    lag_bootstrap_interval,
    match_review_sample,
    recall_wait_curve,
)
from lagline.analyses.lags import (
    class_one_lag,
    lag_by_category,
    lag_by_each_pathogen,
    lag_by_period,
    lag_by_state,
    lag_change_by_pathogen,
    lag_rolling_trend,
    lag_since_year,
    slowest_food_categories,
)
from lagline.analyses.links import lot_linked_events, resolve_firms
from lagline.analyses.match_checks import (
    match_ambiguity,
    match_coverage,
    match_horizon_sensitivity,
    match_placebo_baseline,
    recall_claim_counts,
    recall_prior_outbreaks,
)
from lagline.analyses.one_to_one import match_one_to_one
from lagline.analyses.recalls import (
    approx_distinct_firms,
    firm_recall_record,
    open_recall_backlog,
    recall_event_rollup,
    recall_processing_times,
)
from lagline.analyses.series import (
    outbreak_recall_correlation,
    outbreak_spikes,
    pathogen_month_panel,
)
from lagline.analyses.stricter_matches import (
    match_on_food_vehicle,
    match_within_distribution,
)
from lagline.changes.deliveries import recall_version_history, upsert_recalls
from lagline.changes.keyword_map import apply_keyword_map_change
from lagline.changes.outbreak_ids import carry_outbreak_ids
from lagline.changes.snapshots import outbreak_snapshot_diff, recall_snapshot_diff
from lagline.changes.stored_matches import refresh_matches
from lagline.changes.year_mart import refresh_year_mart
from lagline.jobs.backfill import backfill_year_mart
from lagline.jobs.build import build_all_models
from lagline.jobs.import_files import import_landed_snapshots
from lagline.jobs.ingest import ingest_outbreak_exports, ingest_recall_pages
from lagline.jobs.load import load_raw_outbreaks, load_raw_recalls, load_raw_tables
from lagline.jobs.weekly import weekly_refresh
from lagline.learning.food_category import impute_food_category
from lagline.learning.forecast import forecast_monthly_outbreaks
from lagline.learning.linkage import learned_match_probability, match_agreement_patterns
from lagline.learning.recall_outlook import predict_recall_follows, predict_recall_lag
from lagline.learning.severity import predict_high_severity
from lagline.learning.topics import recall_reason_topics
from lagline.plans.models import (
    dashboard_lag_cube,
    mart_lag_by_food_category,
    mart_lag_by_pathogen,
    mart_lag_by_year,
    mart_recall_severity,
    match_first_recall,
    range_matches_by_day,
    stage_outbreaks,
    stage_recalls,
    tag_outbreaks,
    tag_recalls,
)
from lagline.quality.arrivals import delivery_lateness, snapshot_volumes
from lagline.quality.audit import audit_built_models
from lagline.quality.declared import (
    quality_duplicate_recall_numbers,
    quality_failing_values,
    quality_gate_recalls,
    quality_report,
)
from lagline.quality.duplicates import (
    duplicate_outbreak_reports,
    near_duplicate_products,
)
from lagline.quality.keyword_gaps import (
    frequent_unmapped_terms,
    keyword_map_usage,
    keyword_near_misses,
    unmapped_pathogens,
)
from lagline.quality.profiles import raw_column_profile, recall_schema_drift
from lagline.quality.unreadable import strict_parse_failures
from lagline.sources.outbreak_exports import outbreak_export_counts
from lagline.sources.recall_pages import fetch_completeness
from lagline.streaming.deliveries import (
    stream_class_one_alerts,
    stream_current_recalls,
    stream_stage_recalls,
)
from lagline.streaming.matches import stream_first_recall, stream_overdue_outbreaks
from lagline.streaming.recall_files import stream_load_recall_files
from lagline.streaming.totals import stream_outbreak_month_totals, stream_recall_waves

__all__ = sorted(name for name in globals() if not name.startswith("_"))
