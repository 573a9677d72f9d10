-- with: _clean, _roster, _matchups
SELECT match_id, player_a_name, player_b_name,
  CASE WHEN p > 0.5 THEN player_a_name ELSE player_b_name END AS winner,
  round(100 * CASE WHEN p > 0.5 THEN p ELSE 1 - p END, 2) AS confidence
FROM scored
