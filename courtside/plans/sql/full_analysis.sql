-- with: _clean, _player_rows, _rolling, _career
SELECT * FROM career
