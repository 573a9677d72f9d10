WITH given AS (
  SELECT winner_name, loser_name, score, best_of FROM tour_matches
  UNION ALL SELECT winner_name, loser_name, score, best_of FROM lower_tier_matches
),
numbered AS (SELECT row_number() OVER () AS id, * FROM given),
word_list AS (
  SELECT id, best_of, unnest(regexp_split_to_array(score, '\s+')) AS word,
    generate_subscripts(regexp_split_to_array(score, '\s+'), 1) AS place
  FROM numbered
),
words AS (SELECT * FROM word_list WHERE word <> ''),
readable AS (
  SELECT id, bool_or(word = 'RET') AS retired FROM words GROUP BY id
  HAVING bool_and(regexp_full_match(word, '[0-9]+-[0-9]+(\([0-9]+\))?|RET|W/O')) AND NOT bool_or(word = 'W/O')
),
games AS (
  SELECT id, best_of, place, split_part(word, '-', 1)::BIGINT AS w, regexp_extract(word, '-([0-9]+)', 1)::BIGINT AS l
  FROM words JOIN readable USING (id) WHERE word <> 'RET'
),
judged AS (
  SELECT *, (greatest(w, l), least(w, l)) IN ((7, 6), (13, 12)) AS tie,
    tie OR (greatest(w, l) >= 6 AND abs(w - l) >= 2) AS done
  FROM games
),
counted AS (SELECT *, done AND sum(done::INT) OVER (PARTITION BY id ORDER BY place) = best_of AS decider FROM judged),
totals AS (
  SELECT id, count(*) FILTER (done) AS sets, count(*) FILTER (done AND w > l) AS sets_w, sum(w + l) AS games, sum(w) AS games_w,
    count(*) FILTER (tie) AS ties, count(*) FILTER (tie AND w > l) AS ties_w,
    count(*) FILTER (decider) AS deciders, count(*) FILTER (decider AND w > l) AS deciders_w
  FROM counted GROUP BY id
),
per_match AS (
  SELECT n.winner_name, n.loser_name, r.retired, coalesce(sets, 0) AS sets, coalesce(sets_w, 0) AS sets_w, coalesce(games, 0) AS games,
    coalesce(games_w, 0) AS games_w, coalesce(ties, 0) AS ties, coalesce(ties_w, 0) AS ties_w, coalesce(deciders, 0) AS deciders,
    coalesce(deciders_w, 0) AS deciders_w
  FROM readable r JOIN numbered n USING (id) LEFT JOIN totals USING (id)
),
sides AS (
  SELECT winner_name AS player, sets, sets_w, games, games_w, ties, ties_w, deciders, deciders_w, 0 AS retired FROM per_match
  UNION ALL
  SELECT loser_name, sets, sets - sets_w, games, games - games_w, ties, ties - ties_w, deciders, deciders - deciders_w, retired::INT FROM per_match
)
SELECT coalesce(nullif(player, ''), 'Unknown Player') AS player_name, count(*) AS matches, sum(sets)::BIGINT AS sets, sum(sets_w)::BIGINT AS sets_won,
  sum(games)::BIGINT AS games, sum(games_w)::BIGINT AS games_won, sum(ties)::BIGINT AS tiebreaks, sum(ties_w)::BIGINT AS tiebreaks_won,
  sum(deciders)::BIGINT AS deciders, sum(deciders_w)::BIGINT AS deciders_won, sum(retired)::BIGINT AS retirements
FROM sides GROUP BY player_name
