-- with: _clean, _player_rows
SELECT player_name, opponent_name, count(*) AS matches, sum(won_match)::BIGINT AS wins,
  min(match_date) AS first_met, max(match_date) AS last_met
FROM player_rows WHERE NOT (player_name = 'Unknown Player' AND opponent_name = 'Unknown Player')
GROUP BY player_name, opponent_name
