-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, career_avg_rolling_win_rate, career_avg_rolling_win_rate_hard, career_avg_rolling_win_rate_clay,
  career_avg_rolling_win_rate_grass, career_avg_rolling_win_rate_carpet
FROM career_all
