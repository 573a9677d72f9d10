SELECT * FROM (VALUES
  ('player_rank', 'similarity'), ('opponent_rank', 'target'), ('won_match', 'target'),
  ('player_1st_serve_in', 'target'), ('player_1st_serve_won', 'target'), ('player_2nd_serve_won', 'target'),
  ('player_serve_games', 'target'), ('player_bp_saved', 'target'), ('player_bp_faced', 'target'),
  ('player_ace', 'target'), ('player_df', 'target'), ('rolling_win_rate', 'target'),
  ('rolling_1st_serve_in', 'target'), ('rolling_1st_serve_won', 'target'), ('rolling_2nd_serve_won', 'target'),
  ('rolling_bp_saved', 'target'), ('rolling_bp_faced', 'target'), ('rolling_ace', 'target'), ('rolling_df', 'target')
) v("column", role)
