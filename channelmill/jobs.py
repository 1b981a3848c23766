"""Registry of CLI jobs, grouped by area with each area's main job first."""

from __future__ import annotations

from channelmill.plans.analytics import audience, catalogue, charts, sketches, tags
from channelmill.plans.extract import audits, harvest, playlists
from channelmill.plans.history import channels, mart, merges, videos
from channelmill.plans.landing import files, inspection
from channelmill.plans.models import forecast, likes, recommendations, segments, themes
from channelmill.plans.operations import gaps, logs, objects, progress, rollback
from channelmill.plans.quality import anomalies, consistency, gate, ledgers
from channelmill.plans.transform import announced, curation, runs
from channelmill.plans.warehouse import compaction, erasure, loading, recovery
from channelmill.streaming import alarms, completions, landing, monitors, workflow

# Jobs that read the input tables.
AREAS = {
    "extract": [
        harvest.extract_runs_to_landing,
        harvest.extract_channels,
        harvest.extract_videos,
        harvest.extract_top_video_comments,
        audits.faulty_response_quarantine,
        audits.playlist_detail_mismatches,
        audits.api_call_usage,
        playlists.uploads_playlist_order,
        playlists.playlist_chain_audit,
    ],
    "landing": [
        files.scan_landing_files,
        files.landing_round_trip,
        files.run_manifests,
        inspection.quarantine_bad_lines,
        inspection.landing_schema_discovery,
    ],
    "transform": [
        runs.transform_and_publish_runs,
        announced.transform_from_event_paths,
        runs.responses_to_warehouse,
        curation.curate_channels,
        curation.curate_videos,
        curation.curate_comments,
    ],
    "warehouse": [
        loading.warehouse_load_by_artist,
        loading.warehouse_conform_channels,
        recovery.resume_interrupted_load,
        recovery.reprocess_dirty_runs,
        compaction.compact_processed_videos,
        erasure.withdraw_failed_runs,
        erasure.purge_vanished_content,
    ],
    "quality": [
        gate.quality_gate_decisions,
        gate.quality_outcomes_before_cleaning,
        gate.failed_rule_report,
        ledgers.cleaning_row_ledger,
        ledgers.duplicate_key_report,
        ledgers.column_completeness_profile,
        ledgers.strict_duration_audit,
        consistency.orphan_comments,
        consistency.channel_total_reconciliation,
        consistency.top_video_comment_coverage,
        anomalies.run_volume_anomalies,
        anomalies.counter_regressions,
    ],
    "history": [
        merges.upsert_current_videos,
        merges.upsert_comment_archive,
        videos.video_metadata_history,
        videos.video_changes_between_runs,
        channels.channels_as_of_day,
        channels.channel_growth,
        mart.weekly_channel_mart,
    ],
    "operations": [
        rollback.rollback_failed_runs,
        objects.catalog_crawl_partitions,
        objects.lake_retention_sweep,
        objects.abandoned_run_files,
        logs.structured_run_log,
        logs.run_notifications,
        logs.transform_attempt_durations,
        progress.weekly_run_funnel,
        progress.stalled_runs,
        gaps.dead_letter_events,
        gaps.reannounce_lost_runs,
        gaps.missed_weekly_runs,
    ],
    "streaming": [
        workflow.event_driven_run_workflow,
        workflow.event_driven_harvest,
        completions.completion_events_stream,
        completions.extract_timeouts_stream,
        alarms.failure_alarms_stream,
        alarms.alarm_episodes_stream,
        landing.landing_stream_curation,
        monitors.quality_monitor_stream,
        monitors.view_milestones_stream,
    ],
    "analytics": [
        charts.top_videos_per_run,
        charts.top_videos_overall,
        charts.weekly_trending_videos,
        catalogue.view_gain_by_age,
        catalogue.engagement_by_duration,
        catalogue.upload_cadence,
        catalogue.artist_release_rollup,
        tags.tag_performance,
        tags.tag_pairs,
        tags.tag_communities,
        audience.top_commenters,
        audience.audience_overlap,
        audience.channel_influence_rank,
        audience.comment_report_table,
        sketches.approx_distinct_commenters,
        sketches.approx_view_quantiles,
        sketches.approx_frequent_tags,
    ],
    "models": [
        forecast.forecast_video_views,
        likes.estimate_hidden_likes,
        segments.channel_segments,
        recommendations.recommend_channels,
        themes.comment_themes,
    ],
}

JOBS = {job.__name__: job for jobs in AREAS.values() for job in jobs}

# Commands that operate on individual files or on an existing lake.
TOOLS = [
    runs.transform_files,
    loading.artist_table,
    rollback.withdraw_run,
    erasure.withdraw_failures,
    compaction.fold_published_loads,
    rollback.unused_folders,
]
