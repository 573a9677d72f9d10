-- with: _clean, _player_rows
SELECT * FROM player_rows
