-- with: _clean, _player_rows
SELECT player_name, count(*) AS total_matches, sum(won_match)::BIGINT AS total_wins
FROM player_rows GROUP BY player_name HAVING count(*) >= 50
