-- with: _clean, _player_rows
SELECT player_name, tourney_id, match_num, match_date, won_match, seq FROM numbered
