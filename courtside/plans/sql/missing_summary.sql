-- with: _clean, _player_rows, _rolling
, t AS (SELECT * EXCLUDE (seq) FROM rolling),
counts AS (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM t) ON COLUMNS(*) INTO NAME "column" VALUE missing_count),
total AS (SELECT count(*) AS n FROM t)
SELECT "column", missing_count::BIGINT AS missing_count, 100.0 * missing_count / n AS missing_percent,
  row_number() OVER (ORDER BY 100.0 * missing_count / n DESC, "column" ASC) AS rank
FROM counts, total WHERE missing_count > 0
