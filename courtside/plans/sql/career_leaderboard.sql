-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, total_matches, total_wins, career_win_rate,
  row_number() OVER (ORDER BY total_matches DESC, player_name ASC) AS rank
FROM career
