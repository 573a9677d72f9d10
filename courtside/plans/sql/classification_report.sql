-- with: _clean, _roster, _matchups
, c AS (
  SELECT count(*) AS n,
    count(*) FILTER (WHERE target = 0 AND prediction = 0) AS tp0, count(*) FILTER (WHERE target = 1 AND prediction = 1) AS tp1,
    count(*) FILTER (WHERE prediction = 0) AS pred0, count(*) FILTER (WHERE prediction = 1) AS pred1,
    count(*) FILTER (WHERE target = 0) AS act0, count(*) FILTER (WHERE target = 1) AS act1
  FROM scored
),
m AS (
  SELECT *,
    coalesce(tp0 / nullif(pred0, 0), 0) AS prec0, coalesce(tp1 / nullif(pred1, 0), 0) AS prec1,
    coalesce(tp0 / nullif(act0, 0), 0) AS rec0, coalesce(tp1 / nullif(act1, 0), 0) AS rec1
  FROM c
),
f AS (
  SELECT *, coalesce(2.0 * prec0 * rec0 / nullif(prec0 + rec0, 0), 0) AS f10,
    coalesce(2.0 * prec1 * rec1 / nullif(prec1 + rec1, 0), 0) AS f11
  FROM m
)
SELECT '0' AS label, prec0 AS precision, rec0 AS recall, f10 AS f1, act0 AS support FROM f
UNION ALL SELECT '1', prec1, rec1, f11, act1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tp0 + tp1) / nullif(n, 0), 0), n FROM f
UNION ALL SELECT 'macro avg', (prec0 + prec1) / 2, (rec0 + rec1) / 2, (f10 + f11) / 2, n FROM f
UNION ALL SELECT 'weighted avg', prec0 * (act0 / n) + prec1 * (act1 / n), rec0 * (act0 / n) + rec1 * (act1 / n),
  f10 * (act0 / n) + f11 * (act1 / n), n FROM f
