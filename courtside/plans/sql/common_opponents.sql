-- with: _clean, _player_rows
, pairs AS (
  SELECT DISTINCT least(p1, p2) AS player_a, greatest(p1, p2) AS player_b
  FROM predict_requests WHERE p1 <> p2 AND p1 <> '' AND p2 <> ''
),
met AS (
  SELECT player_name, opponent_name, count(*) AS n, sum(won_match)::BIGINT AS wins FROM player_rows
  WHERE player_name <> opponent_name AND 'Unknown Player' NOT IN (player_name, opponent_name)
  GROUP BY ALL
)
SELECT player_a, player_b, count(b.n) AS common_opponents,
  coalesce(sum(a.n) FILTER (b.n > 0), 0)::BIGINT AS a_matches, coalesce(sum(a.wins) FILTER (b.n > 0), 0)::BIGINT AS a_wins,
  coalesce(sum(b.n), 0)::BIGINT AS b_matches, coalesce(sum(b.wins), 0)::BIGINT AS b_wins,
  avg(a.wins / a.n) FILTER (b.n > 0) AS a_win_rate, avg(b.wins / b.n) AS b_win_rate
FROM pairs LEFT JOIN met a ON a.player_name = player_a
  LEFT JOIN met b ON b.player_name = player_b AND b.opponent_name = a.opponent_name
GROUP BY player_a, player_b
