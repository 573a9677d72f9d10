-- with: _roster
SELECT * FROM roster_clean
