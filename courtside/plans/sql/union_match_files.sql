SELECT * FROM tour_matches
UNION ALL BY NAME
SELECT * REPLACE (CAST(surface AS VARCHAR) AS surface) FROM lower_tier_matches
