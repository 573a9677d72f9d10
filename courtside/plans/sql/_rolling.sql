rolling AS (
  SELECT *,
    avg(won_match) OVER w AS rolling_win_rate,
    avg(CASE WHEN surface = 'Hard' THEN won_match END) OVER w AS rolling_win_rate_hard,
    avg(CASE WHEN surface = 'Clay' THEN won_match END) OVER w AS rolling_win_rate_clay,
    avg(CASE WHEN surface = 'Grass' THEN won_match END) OVER w AS rolling_win_rate_grass,
    avg(CASE WHEN surface = 'Carpet' THEN won_match END) OVER w AS rolling_win_rate_carpet,
    avg(player_1st_serve_in) OVER w AS rolling_1st_serve_in,
    avg(player_1st_serve_won) OVER w AS rolling_1st_serve_won,
    avg(player_2nd_serve_won) OVER w AS rolling_2nd_serve_won,
    avg(player_bp_saved) OVER w AS rolling_bp_saved,
    avg(player_bp_faced) OVER w AS rolling_bp_faced,
    avg(player_ace) OVER w AS rolling_ace,
    avg(player_df) OVER w AS rolling_df
  FROM numbered
  WINDOW w AS (PARTITION BY player_name ORDER BY seq ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
