SELECT tourney_id, match_num,
  (CASE WHEN CAST(w_1stIn AS VARCHAR) = 'nan' THEN NULL ELSE w_1stIn END) AS winner_1st_serve_in, (CASE WHEN CAST(w_1stWon AS VARCHAR) = 'nan' THEN NULL ELSE w_1stWon END) AS winner_1st_serve_won,
  (CASE WHEN CAST(w_2ndWon AS VARCHAR) = 'nan' THEN NULL ELSE w_2ndWon END) AS winner_2nd_serve_won, (CASE WHEN CAST(w_SvGms AS VARCHAR) = 'nan' THEN NULL ELSE w_SvGms END) AS winner_serve_games,
  (CASE WHEN CAST(w_bpSaved AS VARCHAR) = 'nan' THEN NULL ELSE w_bpSaved END) AS winner_bp_saved, (CASE WHEN CAST(w_bpFaced AS VARCHAR) = 'nan' THEN NULL ELSE w_bpFaced END) AS winner_bp_faced,
  (CASE WHEN CAST(winner_rank AS VARCHAR) = 'nan' THEN NULL ELSE winner_rank END) AS winner_rank, (CASE WHEN CAST(winner_rank_points AS VARCHAR) = 'nan' THEN NULL ELSE winner_rank_points END) AS winner_rank_points,
  (CASE WHEN CAST(l_1stIn AS VARCHAR) = 'nan' THEN NULL ELSE l_1stIn END) AS loser_1st_serve_in, (CASE WHEN CAST(l_1stWon AS VARCHAR) = 'nan' THEN NULL ELSE l_1stWon END) AS loser_1st_serve_won,
  (CASE WHEN CAST(l_2ndWon AS VARCHAR) = 'nan' THEN NULL ELSE l_2ndWon END) AS loser_2nd_serve_won, (CASE WHEN CAST(l_SvGms AS VARCHAR) = 'nan' THEN NULL ELSE l_SvGms END) AS loser_serve_games,
  (CASE WHEN CAST(l_bpSaved AS VARCHAR) = 'nan' THEN NULL ELSE l_bpSaved END) AS loser_bp_saved, (CASE WHEN CAST(l_bpFaced AS VARCHAR) = 'nan' THEN NULL ELSE l_bpFaced END) AS loser_bp_faced,
  (CASE WHEN CAST(loser_rank AS VARCHAR) = 'nan' THEN NULL ELSE loser_rank END) AS loser_rank, (CASE WHEN CAST(loser_rank_points AS VARCHAR) = 'nan' THEN NULL ELSE loser_rank_points END) AS loser_rank_points
FROM tour_matches
UNION ALL
SELECT tourney_id, match_num, NULL, NULL, NULL, NULL, NULL, NULL, (CASE WHEN CAST(winner_rank AS VARCHAR) = 'nan' THEN NULL ELSE winner_rank END), NULL,
  NULL, NULL, NULL, NULL, NULL, NULL, (CASE WHEN CAST(loser_rank AS VARCHAR) = 'nan' THEN NULL ELSE loser_rank END), NULL
FROM lower_tier_matches
