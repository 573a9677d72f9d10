-- with: _clean, _player_rows
, long AS (
  UNPIVOT (SELECT player_name AS _p, seq AS _s, tourney_id, surface, player_name, opponent_name, match_result FROM numbered)
  ON tourney_id, surface, player_name, opponent_name, match_result INTO NAME "column" VALUE value
),
firsts AS (SELECT "column", value, min((_p, _s)) AS first FROM long WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY first) - 1 AS code FROM firsts
