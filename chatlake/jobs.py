"""Registry of jobs, grouped by topic. Each job takes ``(spark, data_dir)`` and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chatlake.analytics import (
    cities,
    couriers,
    customers,
    estimates,
    flow,
    load,
    network,
    replies,
    sampling,
)
from chatlake.catalog import housekeeping, inventory, tree
from chatlake.incremental import mart as incremental_mart
from chatlake.incremental import erasure, messages, orders
from chatlake.models import anomalies, forecast, openings, segments
from chatlake.operators import dedupe, enhance, features, mart, message_order, views
from chatlake.plans import landing, lineage, mending, monthly
from chatlake.quality import audits, checks, deliveries, profiles, repairs
from chatlake.sources import json_files, json_lines
from chatlake.streaming import conversations, feed, input_folder, matching
from chatlake.streaming import couriers as live_couriers

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "Deliveries": [
        monthly.monthly_conversation_run,
        monthly.run_row_ledger,
        landing.land_raw_inputs,
        mending.rerun_mended_delivery,
        lineage.conversation_lineage,
        json_files.read_message_files,
        json_files.read_order_files,
        json_lines.read_message_lines,
    ],
    "Messages": [
        enhance.enhance_messages,
        enhance.rejected_messages,
        enhance.read_by_year_month,
        dedupe.dedupe_messages,
        message_order.response_delay_per_message,
        message_order.rank_messages_newest_first,
    ],
    "Conversation mart": [
        features.first_message_senders,
        features.first_response_delays,
        features.last_message_stage,
        features.conversation_aggregates,
        features.abs_response_delay,
        mart.conversation_mart,
        mart.export_mart_csv,
        mart.join_feature_tables,
    ],
    "Data quality": [
        checks.order_count_gate,
        checks.quality_report,
        audits.unmatched_conversations,
        audits.duplicate_order_keys,
        audits.starter_flag_audit,
        audits.participant_mismatches,
        audits.redelivery_impact,
        profiles.batch_period_check,
        profiles.sender_app_coverage,
        profiles.partition_key_profile,
        profiles.message_field_completeness,
        deliveries.input_file_audit,
        deliveries.json_schema_drift,
        deliveries.feed_lateness_profile,
        repairs.recover_rejected_times,
        repairs.unlisted_city_codes,
    ],
    "Long-lived tables": [
        incremental_mart.incremental_mart_upsert,
        incremental_mart.mart_changes_by_run,
        messages.merge_late_messages,
        messages.compact_message_partitions,
        erasure.erase_inactive_customers,
        orders.upsert_orders,
        orders.order_city_history,
    ],
    "Lake catalog": [
        tree.lake_catalog_tree,
        tree.lake_directory_sizes,
        inventory.dataset_inventory,
        inventory.catalog_update,
        monthly.catalog_finished_runs,
        inventory.incomplete_runs,
        housekeeping.lake_cleanup_candidates,
        housekeeping.dataset_volume_changes,
    ],
    "Reports": [
        views.sql_stage_mix_by_city,
        replies.city_response_summary,
        replies.slowest_conversations_by_city,
        replies.response_delay_histogram,
        replies.rolling_city_trend,
        cities.conversation_cube,
        cities.contact_rate_by_city,
        cities.stage_funnel_by_city,
        load.local_hour_load,
        load.peak_open_conversations,
        load.city_volume_spikes,
        couriers.courier_scorecard,
        couriers.courier_overlapping_chats,
        couriers.courier_handovers,
        customers.repeat_contacts,
        customers.customer_chat_cohorts,
        flow.turn_reply_times,
        flow.conversation_sessions,
        flow.stage_transitions,
        flow.awaiting_courier_reply,
        network.repeat_contact_groups,
        network.participant_rank,
    ],
    "Estimates and samples": [
        estimates.approx_monthly_distincts,
        estimates.approx_delay_percentiles,
        estimates.approx_hot_keys,
        estimates.approx_rolling_customers,
        sampling.conversation_review_sample,
    ],
    "Stream backfills": [
        input_folder.stream_input_folder,
        feed.stream_ingest_feed,
        feed.stream_dedupe_feed,
        feed.stream_feed_quality,
        conversations.stream_conversation_mart,
        conversations.stream_city_hourly_counts,
        live_couriers.stream_unanswered_alerts,
        live_couriers.stream_courier_sessions,
        matching.stream_match_orders,
    ],
    "Models": [
        openings.predict_unanswered,
        openings.predict_response_delay,
        segments.courier_segments,
        forecast.forecast_city_conversations,
        anomalies.unusual_conversations,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}
