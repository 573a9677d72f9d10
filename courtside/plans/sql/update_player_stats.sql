-- with: _clean, _player_rows, _rolling, _career, _roster
SELECT r.id, r.name, r.hand, r.height,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_1st_serve_in ELSE r.first_in END AS first_in,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_1st_serve_won ELSE r.first_won END AS first_won,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_2nd_serve_won ELSE r.second_won END AS second_won,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_ace ELSE r.avg_ace END AS avg_ace,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_df ELSE r.avg_df END AS avg_df,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_bp_faced ELSE r.avg_bp_faced END AS avg_bp_faced,
  CASE WHEN c.player_name IS NOT NULL THEN c.career_avg_player_bp_saved ELSE r.avg_bp_saved END AS avg_bp_saved,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_1st_serve_in ELSE r.relative_first_in END AS relative_first_in,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_1st_serve_won ELSE r.relative_first_won END AS relative_first_won,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_2nd_serve_won ELSE r.relative_second_won END AS relative_second_won,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_ace ELSE r.relative_avg_ace END AS relative_avg_ace,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_df ELSE r.relative_avg_df END AS relative_avg_df,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_bp_faced ELSE r.relative_bp_faced END AS relative_bp_faced,
  CASE WHEN c.player_name IS NOT NULL THEN c.latest_rolling_bp_saved ELSE r.relative_bp_saved END AS relative_bp_saved,
  CASE WHEN c.player_name IS NOT NULL THEN c.avg_win_rate ELSE r.overall_wr END AS overall_wr,
  CASE WHEN c.player_name IS NOT NULL THEN c.hard_win_rate ELSE r.hard_court_wr END AS hard_court_wr,
  CASE WHEN c.player_name IS NOT NULL THEN c.grass_win_rate ELSE r.grass_court_wr END AS grass_court_wr,
  CASE WHEN c.player_name IS NOT NULL THEN c.clay_win_rate ELSE r.clay_court_wr END AS clay_court_wr,
  CASE WHEN c.player_name IS NOT NULL THEN c.carpet_win_rate ELSE r.carpet_court_wr END AS carpet_court_wr
FROM roster_clean r LEFT JOIN career c ON c.player_name = r.name
