SELECT tourney_id, match_num, coalesce(nullif(tourney_name, ''), 'Unknown Player') AS tourney_name,
  coalesce(nullif(winner_name, ''), 'Unknown Player') AS winner_name, coalesce(nullif(loser_name, ''), 'Unknown Player') AS loser_name
FROM (SELECT tourney_id, match_num, tourney_name, winner_name, loser_name FROM tour_matches
      UNION ALL SELECT tourney_id, match_num, tourney_name, winner_name, loser_name FROM lower_tier_matches)
