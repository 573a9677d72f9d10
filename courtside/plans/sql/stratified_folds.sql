-- with: _clean, _roster, _matchups, _split
, train AS (SELECT match_id, target, r - quota - 1 AS k, class_rows - quota AS m FROM ranked WHERE r > quota),
sized AS (SELECT *, m // 10 AS q, m % 10 AS rem FROM train)
SELECT match_id, target,
  CAST(CASE WHEN k < rem * (q + 1) THEN k // (q + 1) ELSE rem + (k - rem * (q + 1)) // q END AS INTEGER) AS fold
FROM sized
