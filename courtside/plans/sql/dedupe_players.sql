-- with: _roster
SELECT * FROM by_name
