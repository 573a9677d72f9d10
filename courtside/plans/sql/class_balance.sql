-- with: _clean, _roster, _matchups
SELECT target, count(*) AS row_count,
  (sum(count(*)) FILTER (WHERE target = 0) OVER ())::DOUBLE / nullif(sum(count(*)) FILTER (WHERE target = 1) OVER (), 0) AS pos_weight
FROM matchups GROUP BY target
