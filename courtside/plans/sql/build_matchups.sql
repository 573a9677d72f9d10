-- with: _clean, _roster, _matchups
SELECT * FROM matchups
