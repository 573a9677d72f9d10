-- with: _clean, _player_rows, _rolling
SELECT player_name, tourney_id, match_num, rolling_1st_serve_in, rolling_1st_serve_won, rolling_2nd_serve_won,
  rolling_bp_saved, rolling_bp_faced, rolling_ace, rolling_df
FROM rolling
