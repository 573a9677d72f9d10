ident AS (
  SELECT tourney_id || '_' || CAST(match_num AS VARCHAR) AS match_id, surface, match_date AS tourney_date,
    winner_name, loser_name, winner_id, loser_id
  FROM matches
),
oriented AS (
  SELECT *,
    CASE WHEN a_win THEN winner_name ELSE loser_name END AS player_a_name,
    CASE WHEN a_win THEN loser_name ELSE winner_name END AS player_b_name,
    CASE WHEN a_win THEN 1 ELSE 0 END AS target
  FROM (SELECT *, (('0x' || substr(md5('flip6:' || match_id), 1, 8))::BIGINT % 100) < 50 AS a_win FROM ident)
),
matchups AS (
  SELECT o.match_id, o.surface, o.tourney_date, o.player_a_name, o.player_b_name, o.winner_name, o.loser_name,
    o.winner_id, o.loser_id, o.target,
    coalesce(a.first_in, 0) - coalesce(b.first_in, 0) AS diff_first_in,
    coalesce(a.first_won, 0) - coalesce(b.first_won, 0) AS diff_first_won,
    coalesce(a.second_won, 0) - coalesce(b.second_won, 0) AS diff_second_won,
    coalesce(a.avg_ace, 0) - coalesce(b.avg_ace, 0) AS diff_avg_ace,
    coalesce(a.avg_df, 0) - coalesce(b.avg_df, 0) AS diff_avg_df,
    coalesce(a.avg_bp_faced, 0) - coalesce(b.avg_bp_faced, 0) AS diff_avg_bp_faced,
    coalesce(a.avg_bp_saved, 0) - coalesce(b.avg_bp_saved, 0) AS diff_avg_bp_saved,
    coalesce(a.relative_first_in, 0) - coalesce(b.relative_first_in, 0) AS diff_relative_first_in,
    coalesce(a.relative_first_won, 0) - coalesce(b.relative_first_won, 0) AS diff_relative_first_won,
    coalesce(a.relative_second_won, 0) - coalesce(b.relative_second_won, 0) AS diff_relative_second_won,
    coalesce(a.relative_avg_ace, 0) - coalesce(b.relative_avg_ace, 0) AS diff_relative_avg_ace,
    coalesce(a.relative_avg_df, 0) - coalesce(b.relative_avg_df, 0) AS diff_relative_avg_df,
    coalesce(a.relative_bp_faced, 0) - coalesce(b.relative_bp_faced, 0) AS diff_relative_bp_faced,
    coalesce(a.relative_bp_saved, 0) - coalesce(b.relative_bp_saved, 0) AS diff_relative_bp_saved,
    coalesce(a.overall_wr, 0) - coalesce(b.overall_wr, 0) AS diff_overall_wr,
    (coalesce(a.hand, 0) - coalesce(b.hand, 0))::DOUBLE AS diff_hand,
    coalesce(a.height, 0) - coalesce(b.height, 0) AS diff_height,
    CASE lower(o.surface)
      WHEN 'hard' THEN coalesce(a.hard_court_wr, 0) - coalesce(b.hard_court_wr, 0)
      WHEN 'clay' THEN coalesce(a.clay_court_wr, 0) - coalesce(b.clay_court_wr, 0)
      WHEN 'grass' THEN coalesce(a.grass_court_wr, 0) - coalesce(b.grass_court_wr, 0)
      WHEN 'carpet' THEN coalesce(a.carpet_court_wr, 0) - coalesce(b.carpet_court_wr, 0)
      ELSE 0 END AS diff_surface_wr
  FROM oriented o
  JOIN by_name a ON a.name = o.player_a_name
  JOIN by_name b ON b.name = o.player_b_name
),
scored AS (
  SELECT *, least(1, greatest(0, 0.5 + diff_overall_wr / 2)) AS p,
    CASE WHEN least(1, greatest(0, 0.5 + diff_overall_wr / 2)) > 0.5 THEN 1 ELSE 0 END AS prediction
  FROM matchups
)
