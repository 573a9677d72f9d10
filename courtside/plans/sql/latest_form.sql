-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, latest_rolling_1st_serve_in, latest_rolling_1st_serve_won, latest_rolling_2nd_serve_won,
  latest_rolling_bp_saved, latest_rolling_bp_faced, latest_rolling_ace, latest_rolling_df
FROM career_all
