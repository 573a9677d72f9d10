SELECT tourney_id, match_num,
  w_1stIn AS winner_1st_serve_in, w_1stWon AS winner_1st_serve_won, w_2ndWon AS winner_2nd_serve_won,
  w_SvGms AS winner_serve_games, w_bpSaved AS winner_bp_saved, w_bpFaced AS winner_bp_faced,
  w_ace AS winner_ace, w_df AS winner_df,
  l_1stIn AS loser_1st_serve_in, l_1stWon AS loser_1st_serve_won, l_2ndWon AS loser_2nd_serve_won,
  l_SvGms AS loser_serve_games, l_bpSaved AS loser_bp_saved, l_bpFaced AS loser_bp_faced,
  l_ace AS loser_ace, l_df AS loser_df
FROM tour_matches
