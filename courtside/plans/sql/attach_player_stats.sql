-- with: _clean, _roster, _matchups
SELECT i.match_id, i.winner_name, i.loser_name, a.id AS winner_roster_id, b.id AS loser_roster_id,
  (a.id IS NOT NULL AND b.id IS NOT NULL) AS kept
FROM ident i LEFT JOIN by_name a ON a.name = i.winner_name LEFT JOIN by_name b ON b.name = i.loser_name
