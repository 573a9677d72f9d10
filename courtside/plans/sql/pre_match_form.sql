-- with: _clean, _player_rows
SELECT player_name, tourney_id, match_num,
  count(*) OVER w AS prior_matches,
  avg(won_match) OVER w AS prior_win_rate,
  avg(player_ace) OVER w AS prior_ace,
  avg(player_1st_serve_won) OVER w AS prior_1st_serve_won
FROM numbered
WINDOW w AS (PARTITION BY player_name ORDER BY seq ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
