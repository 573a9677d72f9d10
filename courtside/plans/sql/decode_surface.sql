-- with: _clean
SELECT tourney_id, match_num, surface FROM matches
