-- with: _clean, _player_rows, _rolling, _career
SELECT player_name AS name,
  career_avg_player_1st_serve_in AS first_in, career_avg_player_1st_serve_won AS first_won,
  career_avg_player_2nd_serve_won AS second_won, career_avg_player_ace AS avg_ace, career_avg_player_df AS avg_df,
  career_avg_player_bp_faced AS avg_bp_faced, career_avg_player_bp_saved AS avg_bp_saved,
  latest_rolling_1st_serve_in AS relative_first_in, latest_rolling_1st_serve_won AS relative_first_won,
  latest_rolling_2nd_serve_won AS relative_second_won, latest_rolling_ace AS relative_avg_ace,
  latest_rolling_df AS relative_avg_df, latest_rolling_bp_faced AS relative_bp_faced,
  latest_rolling_bp_saved AS relative_bp_saved, avg_win_rate AS overall_wr,
  hard_win_rate AS hard_court_wr, grass_win_rate AS grass_court_wr, clay_win_rate AS clay_court_wr,
  carpet_win_rate AS carpet_court_wr
FROM career
