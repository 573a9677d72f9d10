SELECT nullif(tourney_id, '') AS tourney_id, match_num, nullif(tourney_name, '') AS tourney_name,
  nullif(surface, '') AS surface, nullif(tourney_level, '') AS tourney_level, nullif(tourney_date, '') AS tourney_date,
  nullif(winner_entry, '') AS winner_entry, nullif(winner_name, '') AS winner_name, nullif(winner_hand, '') AS winner_hand,
  nullif(winner_ioc, '') AS winner_ioc, nullif(loser_entry, '') AS loser_entry, nullif(loser_name, '') AS loser_name,
  nullif(loser_hand, '') AS loser_hand, nullif(loser_ioc, '') AS loser_ioc, nullif(score, '') AS score,
  nullif(round, '') AS round, nullif(source_file, '') AS source_file
FROM tour_matches
