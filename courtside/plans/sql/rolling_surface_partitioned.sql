-- with: _clean, _player_rows
, normed AS (
  SELECT *, CASE lower(regexp_replace(surface, '^\s+|\s+$', '', 'g'))
    WHEN 'hard' THEN 'Hard' WHEN 'clay' THEN 'Clay' WHEN 'grass' THEN 'Grass' WHEN 'carpet' THEN 'Carpet' END AS s
  FROM player_rows
),
ranked AS (
  SELECT *, avg(won_match) OVER (PARTITION BY player_name, s
    ORDER BY match_date ASC NULLS LAST, won_match DESC, tourney_id ASC, match_num ASC
    ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS rate
  FROM normed WHERE s IN ('Hard', 'Clay', 'Grass', 'Carpet')
)
SELECT player_name, tourney_id, match_num,
  CASE WHEN s = 'Hard' THEN rate END AS rolling_win_rate_hard,
  CASE WHEN s = 'Clay' THEN rate END AS rolling_win_rate_clay,
  CASE WHEN s = 'Grass' THEN rate END AS rolling_win_rate_grass,
  CASE WHEN s = 'Carpet' THEN rate END AS rolling_win_rate_carpet
FROM ranked
UNION ALL
SELECT player_name, tourney_id, match_num, NULL, NULL, NULL, NULL
FROM normed WHERE s IS NULL OR s NOT IN ('Hard', 'Clay', 'Grass', 'Carpet')
