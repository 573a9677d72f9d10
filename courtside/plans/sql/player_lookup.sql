-- with: _roster
SELECT a.asked_name, r.* FROM (SELECT DISTINCT p1 AS asked_name FROM predict_requests WHERE p1 IS NOT NULL) a
JOIN roster_clean r ON r.name = a.asked_name
