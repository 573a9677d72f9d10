-- with: _roster
SELECT q.request_id, q.p1, q.p2, a.id AS p1_id, b.id AS p2_id,
  CASE WHEN a.id IS NULL OR b.id IS NULL THEN 'Player stats not found for one or both players' END AS error
FROM predict_requests q
LEFT JOIN by_name a ON a.name = q.p1
LEFT JOIN by_name b ON b.name = q.p2
WHERE NOT (q.p1 IS NULL OR q.p1 = '' OR q.p2 IS NULL OR q.p2 = '' OR q.surface IS NULL OR q.surface = '') AND q.p1 <> q.p2
