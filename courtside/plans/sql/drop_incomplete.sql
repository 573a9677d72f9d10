-- with: _clean, _player_rows, _rolling
SELECT player_name, tourney_id, match_num, won_match, rolling_win_rate FROM rolling WHERE rolling_win_rate IS NOT NULL
