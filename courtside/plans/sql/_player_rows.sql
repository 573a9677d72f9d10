player_rows AS (
  SELECT tourney_id, match_num, match_date, surface, winner_name AS player_name, loser_name AS opponent_name,
    winner_rank AS player_rank, loser_rank AS opponent_rank, 1 AS won_match, 'W' AS match_result,
    winner_1st_serve_in AS player_1st_serve_in, winner_1st_serve_won AS player_1st_serve_won,
    winner_2nd_serve_won AS player_2nd_serve_won, winner_serve_games AS player_serve_games,
    winner_bp_saved AS player_bp_saved, winner_bp_faced AS player_bp_faced, winner_ace AS player_ace, winner_df AS player_df
  FROM matches
  UNION ALL
  SELECT tourney_id, match_num, match_date, surface, loser_name, winner_name, loser_rank, winner_rank, 0, 'L',
    loser_1st_serve_in, loser_1st_serve_won, loser_2nd_serve_won, loser_serve_games,
    loser_bp_saved, loser_bp_faced, loser_ace, loser_df
  FROM matches
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY player_name
    ORDER BY match_date ASC NULLS LAST, won_match DESC, tourney_id ASC, match_num ASC) AS seq
  FROM player_rows
)
