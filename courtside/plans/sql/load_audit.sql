-- with: _clean, _player_rows, _roster, _matchups
, names AS (SELECT regexp_replace(coalesce(name_first, '') || ' ' || coalesce(name_last, ''), '^\s+|\s+$', '', 'g') AS n FROM player_register),
built AS (SELECT count(*) AS c FROM matchups),
kept AS (SELECT count(*) AS c FROM matches)
SELECT 'register_read' AS stage, count(*) AS row_count FROM player_register
UNION ALL SELECT 'register_nameless', count(*) FILTER (WHERE length(n) = 0) FROM names
UNION ALL SELECT 'players_stored', count(*) FILTER (WHERE length(n) > 0) FROM names
UNION ALL SELECT 'matches_read', count(*) FROM matches
UNION ALL SELECT 'player_rows', count(*) FROM player_rows
UNION ALL SELECT 'matchups_built', c FROM built
UNION ALL SELECT 'matchups_skipped', (SELECT c FROM kept) - c FROM built
UNION ALL SELECT 'train_rows', c - CAST(ceil(0.1 * c) AS BIGINT) FROM built
UNION ALL SELECT 'test_rows', CAST(ceil(0.1 * c) AS BIGINT) FROM built
