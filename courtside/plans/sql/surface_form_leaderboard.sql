-- with: _clean, _player_rows
, known AS (
  SELECT *, upper(left(trim(surface), 1)) || lower(substr(trim(surface), 2)) AS court FROM player_rows
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY court, player_name
    ORDER BY match_date DESC NULLS FIRST, won_match, tourney_id DESC NULLS LAST, match_num DESC NULLS LAST) AS back
  FROM known WHERE court IN ('Hard', 'Clay', 'Grass', 'Carpet')
), form AS (
  SELECT court AS surface, player_name, avg(won_match) FILTER (back <= 20) AS current_win_rate,
    count(*) AS surface_matches, max(match_date) AS last_match
  FROM placed GROUP BY ALL HAVING count(*) >= 10
)
SELECT surface, row_number() OVER (PARTITION BY surface
    ORDER BY current_win_rate DESC, surface_matches DESC, player_name) AS rank,
  player_name, current_win_rate, surface_matches, last_match
FROM form
