-- with: _clean, _roster, _matchups, _split
SELECT match_id, target, r <= quota AS is_test FROM ranked
