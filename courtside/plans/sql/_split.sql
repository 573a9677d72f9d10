counts AS (SELECT target, count(*) AS class_rows FROM matchups GROUP BY target),
tot AS (SELECT sum(class_rows) AS n, ceil(0.1 * sum(class_rows)) AS n_test FROM counts),
shares AS (
  SELECT c.target, c.class_rows, CAST(floor(t.n_test * c.class_rows / t.n) AS BIGINT) AS fl,
    t.n_test * c.class_rows / t.n - floor(t.n_test * c.class_rows / t.n) AS frac, t.n_test
  FROM counts c, tot t
),
quotas AS (
  SELECT target, class_rows,
    CAST(fl + CASE WHEN row_number() OVER (ORDER BY frac DESC, target ASC) <= n_test - sum(fl) OVER () THEN 1 ELSE 0 END AS BIGINT) AS quota
  FROM shares
),
ranked AS (
  SELECT m.match_id, m.target, q.class_rows, q.quota,
    row_number() OVER (PARTITION BY m.target ORDER BY ('0x' || substr(md5('split6:' || m.match_id), 1, 8))::BIGINT, m.match_id) AS r
  FROM matchups m JOIN quotas q USING (target)
)
