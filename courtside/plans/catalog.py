"""Every batch job of the library by name; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtside.plans import analysis, exports, features, imputation, matches, roster, scoring, seasons, training

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "union_match_files": matches.union_match_files,
    "standardise_columns": matches.standardise_columns,
    "blank_to_null": matches.blank_to_null,
    "coerce_numeric": matches.coerce_numeric,
    "decode_surface": matches.decode_surface,
    "fill_names": matches.fill_names,
    "parse_match_date": matches.parse_match_date,
    "ingest_match_files": matches.ingest_match_files,
    "player_matches": matches.player_matches,
    "distinct_players": matches.distinct_players,
    "head_to_head": matches.head_to_head,
    "common_opponents": matches.common_opponents,
    "score_records": matches.score_records,
    "career_opponent_averages": matches.career_opponent_averages,
    "match_file_audit": matches.match_file_audit,
    "career_identity_audit": matches.career_identity_audit,
    "chronological_order": analysis.chronological_order,
    "rolling_win_rate": analysis.rolling_win_rate,
    "rolling_serve_stats": analysis.rolling_serve_stats,
    "rolling_surface_masked": analysis.rolling_surface_masked,
    "rolling_surface_partitioned": analysis.rolling_surface_partitioned,
    "pre_match_form": analysis.pre_match_form,
    "surface_form_leaderboard": analysis.surface_form_leaderboard,
    "career_summary": analysis.career_summary,
    "latest_form": analysis.latest_form,
    "career_serve_averages": analysis.career_serve_averages,
    "career_other_averages": analysis.career_other_averages,
    "surface_win_rates": analysis.surface_win_rates,
    "ace_df_summary": analysis.ace_df_summary,
    "min_matches_filter": analysis.min_matches_filter,
    "full_analysis": analysis.full_analysis,
    "career_leaderboard": analysis.career_leaderboard,
    "form_leaderboard": analysis.form_leaderboard,
    "drop_incomplete": analysis.drop_incomplete,
    "missing_summary": analysis.missing_summary,
    "top_missing": analysis.top_missing,
    "career_to_profile": analysis.career_to_profile,
    "scan_career": analysis.scan_career,
    "write_csv_exports": exports.write_csv_exports,
    "scan_players": roster.scan_players,
    "player_full_name": roster.player_full_name,
    "drop_nameless": roster.drop_nameless,
    "encode_hand": roster.encode_hand,
    "median_height": roster.median_height,
    "fill_height": roster.fill_height,
    "build_players": roster.build_players,
    "replace_player_table": roster.replace_player_table_job,
    "scan_player_table": roster.scan_player_table,
    "dedupe_players": roster.dedupe_players,
    "list_players": roster.list_players,
    "player_lookup": roster.player_lookup,
    "update_player_stats": roster.update_player_stats,
    "refresh_player_table": roster.refresh_player_table,
    "player_strength": roster.player_strength,
    "player_comparison": roster.player_comparison,
    "reconcile_player_names": roster.reconcile_player_names,
    "load_audit": roster.load_audit,
    "matchup_identity": features.matchup_identity,
    "orient_matchups": features.orient_matchups,
    "attach_player_stats": features.attach_player_stats,
    "build_matchups": features.build_matchups,
    "stat_differences": features.stat_differences,
    "surface_difference": features.surface_difference,
    "class_balance": features.class_balance,
    "stratified_split": features.stratified_split,
    "stratified_folds": features.stratified_folds,
    "classification_report": features.classification_report,
    "roc_auc": features.roc_auc,
    "pick_winner": features.pick_winner,
    "pre_match_matchups": seasons.pre_match_matchups,
    "time_split_evaluation": seasons.time_split_evaluation,
    "calibration_report": seasons.calibration_report,
    "model_versus_ranking": seasons.model_versus_ranking,
    "feature_importance": seasons.feature_importance,
    "train_and_evaluate": training.train_and_evaluate,
    "random_search": training.random_search,
    "best_candidate": training.best_candidate,
    "cv_report": training.cv_report,
    "log_loss_curve": training.log_loss_curve,
    "train_classifier": training.train_classifier,
    "score_matchups": training.score_matchups,
    "model_roundtrip": training.model_roundtrip,
    "validate_requests": scoring.validate_requests,
    "resolve_requests": scoring.resolve_requests,
    "predict_matchups": scoring.predict_matchups,
    "surface_sweep": scoring.surface_sweep,
    "impute_column_roles": imputation.impute_column_roles,
    "encode_categories": imputation.encode_categories,
    "sample_donors": imputation.sample_donors,
    "scale_similarity": imputation.scale_similarity,
    "knn_neighbours": imputation.knn_neighbours,
    "knn_impute": imputation.knn_impute,
}
