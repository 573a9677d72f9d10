-- with: _clean, _player_rows, _rolling
SELECT player_name, tourney_id, match_num, rolling_win_rate_hard, rolling_win_rate_clay, rolling_win_rate_grass,
  rolling_win_rate_carpet
FROM rolling
