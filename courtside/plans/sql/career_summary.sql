-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, career_start, career_end, total_matches, total_wins, career_win_rate, highest_ranking, avg_win_rate
FROM career_all
