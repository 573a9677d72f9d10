-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, latest_rolling_avg_ace, avg_ace, latest_rolling_avg_df, avg_df FROM career_all
