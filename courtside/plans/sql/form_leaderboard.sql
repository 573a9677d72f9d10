-- with: _clean, _player_rows
, rolled AS (
  SELECT *, avg(player_ace) OVER w AS r_ace, avg(player_1st_serve_won) OVER w AS r_fsw
  FROM numbered WINDOW w AS (PARTITION BY player_name ORDER BY seq ROWS BETWEEN 24 PRECEDING AND CURRENT ROW)
),
agg AS (
  SELECT player_name, count(*) AS total_matches, sum(won_match)::BIGINT AS total_wins,
    round_even(sum(won_match)::DOUBLE / count(*) * 1e4, 0) / 1e4 AS career_win_rate,
    round_even(avg(CASE WHEN surface = 'Hard' THEN won_match END) * 1e4, 0) / 1e4 AS hard_win_rate,
    round_even(avg(CASE WHEN surface = 'Clay' THEN won_match END) * 1e4, 0) / 1e4 AS clay_win_rate,
    round_even(avg(CASE WHEN surface = 'Grass' THEN won_match END) * 1e4, 0) / 1e4 AS grass_win_rate,
    round_even(avg(CASE WHEN surface = 'Carpet' THEN won_match END) * 1e4, 0) / 1e4 AS carpet_win_rate,
    arg_max(r_ace, seq) FILTER (WHERE r_ace IS NOT NULL) AS latest_rolling_ace,
    arg_max(r_fsw, seq) FILTER (WHERE r_fsw IS NOT NULL) AS latest_rolling_1st_serve_won
  FROM rolled GROUP BY player_name HAVING count(*) >= 50
)
SELECT *, row_number() OVER (ORDER BY total_matches DESC, player_name ASC) AS rank_by_matches FROM agg
