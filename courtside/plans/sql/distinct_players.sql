-- with: _clean, _player_rows
SELECT player_name, count(*) AS matches FROM player_rows GROUP BY player_name
