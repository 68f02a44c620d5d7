"""Job registry. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from boardwatch.plans import (
    airtime,
    dashboard,
    estimates,
    exports,
    feed,
    indices,
    monitoring,
    move_tree,
    network,
    openings,
    players,
    ratings,
    results,
    rollover,
    saved_panels,
    search,
    topics,
    tracking,
    training,
    training_data,
    validation,
)
from boardwatch.streaming import (
    activity,
    collect,
    enrich,
    flow,
    ingest,
    learning,
    once,
    panels,
    route,
    score,
    sessions,
    stale,
    upserts,
)

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, tuple[Job, ...]] = {
    "The flow": (
        collect.live_feed_collect,
        collect.ended_game_collect,
        route.route_intake_to_topics,
        ingest.ended_stream_ingest,
        score.live_stream_score,
        dashboard.dashboard_refresh,
        flow.feed_to_dashboard,
        flow.broker_to_search_index,
    ),
    "Feed and collector": (
        feed.feed_line_quarantine,
        feed.channel_status_counts,
        feed.new_ids_per_poll,
        feed.poll_health_hourly,
        tracking.tracked_games,
        tracking.export_request_batches,
        tracking.export_tracked,
        tracking.ended_emissions_replay,
        tracking.collector_result_lag,
        tracking.overturned_results,
        exports.export_envelopes_json,
    ),
    "Topics": (
        route.topic_dead_letters,
        ingest.topic_replay_since,
        topics.topic_lateness,
        topics.topic_field_usage,
        topics.topic_index_reconcile,
        once.stream_ended_once,
        once.stream_ended_once_expiring,
        stale.stream_stale_games,
        activity.stream_activity_windows,
        sessions.stream_player_sessions,
        enrich.stream_live_result_join,
        enrich.stream_live_head_to_head,
    ),
    "Indices": (
        indices.all_indices_scan,
        indices.live_index_dedupe,
        indices.index_compaction,
        rollover.index_rollover_catalog,
        indices.ended_result_conflicts,
        indices.index_field_profile,
        search.ended_game_search,
        upserts.ended_games_upsert,
        upserts.live_board_upsert,
    ),
    "Panels": (
        dashboard.dashboard_per_game,
        dashboard.top_players_with_other,
        saved_panels.saved_terms_panels,
        saved_panels.saved_histogram_panels,
        saved_panels.saved_panel_health,
        panels.stream_dashboard,
        panels.stream_top_terms,
        panels.stream_rating_histograms,
        panels.daily_panel_counts_merge,
        estimates.approx_daily_distinct,
        estimates.approx_rolling_players,
        estimates.approx_rating_quantiles,
        estimates.approx_frequent_terms,
    ),
    "Games and openings": (
        openings.opening_outcomes_rollup,
        openings.top_openings_by_rating_band,
        openings.opening_weekly_trend,
        move_tree.opening_move_tree,
        results.outcome_by_rating_gap,
        results.game_endings_cube,
        results.biggest_upsets,
        airtime.game_lifecycle,
        airtime.peak_concurrent_games,
    ),
    "Players": (
        players.player_records,
        players.head_to_head,
        players.player_win_streaks,
        players.player_repertoire,
        players.live_game_prior_form,
        ratings.rating_leaderboard,
        ratings.player_rating_history,
        ratings.player_performance,
        network.player_strength_fit,
        network.player_win_rank,
        network.opponent_components,
        network.win_chain_distance,
    ),
    "Training data": (
        training_data.training_csv_load,
        training_data.training_csv_export,
        training_data.training_set_merge,
        training_data.train_test_split_by_game,
        training_data.label_and_rating_index,
        training_data.live_feature_vectors,
    ),
    "Models": (
        training.winner_model_train,
        training.winner_probabilities,
        training.winner_tree_model,
        training.live_index_rescore,
        validation.winner_model_tuning,
        validation.winner_model_backtest,
        validation.winner_calibration,
        learning.stream_model_refresh,
    ),
    "Model monitoring": (
        monitoring.decode_predictions,
        monitoring.prediction_confusion,
        monitoring.prediction_accuracy_daily,
        monitoring.prediction_flips,
        monitoring.rating_drift,
        learning.stream_prediction_accuracy,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for group in JOB_GROUPS.values() for job in group
}
