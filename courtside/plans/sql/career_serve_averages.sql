-- with: _clean, _player_rows, _rolling, _career
SELECT player_name, career_avg_player_1st_serve_in, career_avg_player_1st_serve_won, career_avg_player_2nd_serve_won,
  career_avg_player_serve_games, career_avg_player_bp_saved, career_avg_player_bp_faced, career_avg_player_ace,
  career_avg_player_df
FROM career_all
