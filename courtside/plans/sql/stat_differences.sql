-- with: _clean, _roster, _matchups
SELECT * EXCLUDE (surface, tourney_date, player_a_name, player_b_name, winner_name, loser_name, winner_id, loser_id, diff_surface_wr)
FROM matchups
