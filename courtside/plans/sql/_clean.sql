tour_clean AS (
  SELECT tourney_id, match_num, nullif(tourney_name, '') AS tourney_name_raw, nullif(tourney_level, '') AS tourney_level,
    coalesce(nullif(surface, ''), 'Unknown') AS surface,
    CASE WHEN regexp_matches(regexp_replace(tourney_date, '\.0$', ''), '^[0-9]{8}$')
         THEN try_strptime(regexp_replace(tourney_date, '\.0$', ''), '%Y%m%d')::DATE END AS match_date,
    winner_id, coalesce(nullif(winner_name, ''), 'Unknown Player') AS winner_name, (CASE WHEN CAST(winner_rank AS VARCHAR) = 'nan' THEN NULL ELSE winner_rank END) AS winner_rank,
    loser_id, coalesce(nullif(loser_name, ''), 'Unknown Player') AS loser_name, (CASE WHEN CAST(loser_rank AS VARCHAR) = 'nan' THEN NULL ELSE loser_rank END) AS loser_rank,
    (CASE WHEN CAST(w_1stIn AS VARCHAR) = 'nan' THEN NULL ELSE w_1stIn END) AS winner_1st_serve_in, (CASE WHEN CAST(w_1stWon AS VARCHAR) = 'nan' THEN NULL ELSE w_1stWon END) AS winner_1st_serve_won,
    (CASE WHEN CAST(w_2ndWon AS VARCHAR) = 'nan' THEN NULL ELSE w_2ndWon END) AS winner_2nd_serve_won, (CASE WHEN CAST(w_SvGms AS VARCHAR) = 'nan' THEN NULL ELSE w_SvGms END) AS winner_serve_games,
    (CASE WHEN CAST(w_bpSaved AS VARCHAR) = 'nan' THEN NULL ELSE w_bpSaved END) AS winner_bp_saved, (CASE WHEN CAST(w_bpFaced AS VARCHAR) = 'nan' THEN NULL ELSE w_bpFaced END) AS winner_bp_faced,
    (CASE WHEN CAST(w_ace AS VARCHAR) = 'nan' THEN NULL ELSE w_ace END) AS winner_ace, (CASE WHEN CAST(w_df AS VARCHAR) = 'nan' THEN NULL ELSE w_df END) AS winner_df,
    (CASE WHEN CAST(l_1stIn AS VARCHAR) = 'nan' THEN NULL ELSE l_1stIn END) AS loser_1st_serve_in, (CASE WHEN CAST(l_1stWon AS VARCHAR) = 'nan' THEN NULL ELSE l_1stWon END) AS loser_1st_serve_won,
    (CASE WHEN CAST(l_2ndWon AS VARCHAR) = 'nan' THEN NULL ELSE l_2ndWon END) AS loser_2nd_serve_won, (CASE WHEN CAST(l_SvGms AS VARCHAR) = 'nan' THEN NULL ELSE l_SvGms END) AS loser_serve_games,
    (CASE WHEN CAST(l_bpSaved AS VARCHAR) = 'nan' THEN NULL ELSE l_bpSaved END) AS loser_bp_saved, (CASE WHEN CAST(l_bpFaced AS VARCHAR) = 'nan' THEN NULL ELSE l_bpFaced END) AS loser_bp_faced,
    (CASE WHEN CAST(l_ace AS VARCHAR) = 'nan' THEN NULL ELSE l_ace END) AS loser_ace, (CASE WHEN CAST(l_df AS VARCHAR) = 'nan' THEN NULL ELSE l_df END) AS loser_df,
    nullif(score, '') AS score, nullif(source_file, '') AS source_file
  FROM tour_matches
),
lower_clean AS (
  SELECT tourney_id, match_num, nullif(tourney_name, '') AS tourney_name_raw, nullif(tourney_level, '') AS tourney_level,
    CASE surface WHEN 1 THEN 'Hard' WHEN 2 THEN 'Clay' WHEN 3 THEN 'Grass' WHEN 4 THEN 'Carpet' ELSE 'Unknown' END AS surface,
    CASE WHEN regexp_matches(nullif(date, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d')::DATE
         WHEN regexp_matches(nullif(date, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?$')
         THEN try_cast(date AS TIMESTAMP)::DATE END AS match_date,
    winner_id, coalesce(nullif(winner_name, ''), 'Unknown Player') AS winner_name, (CASE WHEN CAST(winner_rank AS VARCHAR) = 'nan' THEN NULL ELSE winner_rank END) AS winner_rank,
    loser_id, coalesce(nullif(loser_name, ''), 'Unknown Player') AS loser_name, (CASE WHEN CAST(loser_rank AS VARCHAR) = 'nan' THEN NULL ELSE loser_rank END) AS loser_rank,
    NULL::DOUBLE AS winner_1st_serve_in, NULL::DOUBLE AS winner_1st_serve_won, NULL::DOUBLE AS winner_2nd_serve_won,
    NULL::DOUBLE AS winner_serve_games, NULL::DOUBLE AS winner_bp_saved, NULL::DOUBLE AS winner_bp_faced,
    NULL::DOUBLE AS winner_ace, NULL::DOUBLE AS winner_df,
    NULL::DOUBLE AS loser_1st_serve_in, NULL::DOUBLE AS loser_1st_serve_won, NULL::DOUBLE AS loser_2nd_serve_won,
    NULL::DOUBLE AS loser_serve_games, NULL::DOUBLE AS loser_bp_saved, NULL::DOUBLE AS loser_bp_faced,
    NULL::DOUBLE AS loser_ace, NULL::DOUBLE AS loser_df,
    nullif(score, '') AS score, nullif(source_file, '') AS source_file
  FROM lower_tier_matches
),
matches AS (
  SELECT tourney_id, match_num, coalesce(tourney_name_raw, 'Unknown Player') AS tourney_name, * EXCLUDE (tourney_id, match_num, tourney_name_raw)
  FROM (SELECT * FROM tour_clean UNION ALL SELECT * FROM lower_clean)
)
