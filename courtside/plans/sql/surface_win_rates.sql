-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, hard_win_rate, clay_win_rate, grass_win_rate, carpet_win_rate FROM career_all
