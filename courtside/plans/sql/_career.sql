career_all AS (
  SELECT player_name,
    min(match_date) AS career_start, max(match_date) AS career_end,
    count(*) AS total_matches, sum(won_match)::BIGINT AS total_wins,
    round_even(sum(won_match)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS career_win_rate,
    min(player_rank) AS highest_ranking,
    round_even(sum(won_match)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS avg_win_rate,
    arg_max(rolling_1st_serve_in, seq) FILTER (WHERE rolling_1st_serve_in IS NOT NULL) AS latest_rolling_1st_serve_in,
    arg_max(rolling_1st_serve_won, seq) FILTER (WHERE rolling_1st_serve_won IS NOT NULL) AS latest_rolling_1st_serve_won,
    arg_max(rolling_2nd_serve_won, seq) FILTER (WHERE rolling_2nd_serve_won IS NOT NULL) AS latest_rolling_2nd_serve_won,
    arg_max(rolling_bp_saved, seq) FILTER (WHERE rolling_bp_saved IS NOT NULL) AS latest_rolling_bp_saved,
    arg_max(rolling_bp_faced, seq) FILTER (WHERE rolling_bp_faced IS NOT NULL) AS latest_rolling_bp_faced,
    arg_max(rolling_ace, seq) FILTER (WHERE rolling_ace IS NOT NULL) AS latest_rolling_ace,
    arg_max(rolling_df, seq) FILTER (WHERE rolling_df IS NOT NULL) AS latest_rolling_df,
    round_even(avg(player_1st_serve_in) * 1e4, 0) / 1e4 AS career_avg_player_1st_serve_in,
    round_even(avg(player_1st_serve_won) * 1e4, 0) / 1e4 AS career_avg_player_1st_serve_won,
    round_even(avg(player_2nd_serve_won) * 1e4, 0) / 1e4 AS career_avg_player_2nd_serve_won,
    round_even(avg(player_serve_games) * 1e4, 0) / 1e4 AS career_avg_player_serve_games,
    round_even(avg(player_bp_saved) * 1e4, 0) / 1e4 AS career_avg_player_bp_saved,
    round_even(avg(player_bp_faced) * 1e4, 0) / 1e4 AS career_avg_player_bp_faced,
    round_even(avg(player_ace) * 1e4, 0) / 1e4 AS career_avg_player_ace,
    round_even(avg(player_df) * 1e4, 0) / 1e4 AS career_avg_player_df,
    round_even(avg(rolling_win_rate) * 1e4, 0) / 1e4 AS career_avg_rolling_win_rate,
    round_even(avg(rolling_win_rate_hard) * 1e4, 0) / 1e4 AS career_avg_rolling_win_rate_hard,
    round_even(avg(rolling_win_rate_clay) * 1e4, 0) / 1e4 AS career_avg_rolling_win_rate_clay,
    round_even(avg(rolling_win_rate_grass) * 1e4, 0) / 1e4 AS career_avg_rolling_win_rate_grass,
    round_even(avg(rolling_win_rate_carpet) * 1e4, 0) / 1e4 AS career_avg_rolling_win_rate_carpet,
    round_even(avg(CASE WHEN surface = 'Hard' THEN won_match END) * 1e4, 0) / 1e4 AS hard_win_rate,
    round_even(avg(CASE WHEN surface = 'Clay' THEN won_match END) * 1e4, 0) / 1e4 AS clay_win_rate,
    round_even(avg(CASE WHEN surface = 'Grass' THEN won_match END) * 1e4, 0) / 1e4 AS grass_win_rate,
    round_even(avg(CASE WHEN surface = 'Carpet' THEN won_match END) * 1e4, 0) / 1e4 AS carpet_win_rate,
    round_even((arg_max(rolling_ace, seq) FILTER (WHERE rolling_ace IS NOT NULL)) * 1e4, 0) / 1e4 AS latest_rolling_avg_ace,
    round_even(avg(player_ace) * 1e4, 0) / 1e4 AS avg_ace,
    round_even((arg_max(rolling_df, seq) FILTER (WHERE rolling_df IS NOT NULL)) * 1e4, 0) / 1e4 AS latest_rolling_avg_df,
    round_even(avg(player_df) * 1e4, 0) / 1e4 AS avg_df
  FROM rolling
  GROUP BY player_name
),
career AS (SELECT * FROM career_all WHERE total_matches >= 10)
