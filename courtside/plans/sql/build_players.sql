SELECT row_number() OVER (ORDER BY player_id) AS id, name, CASE WHEN hand = 'R' THEN 1 ELSE 0 END AS hand,
  coalesce(floor((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END))::DOUBLE, (SELECT median((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END)) FROM player_register)) AS height,
  NULL::DOUBLE AS first_in, NULL::DOUBLE AS first_won, NULL::DOUBLE AS second_won, NULL::DOUBLE AS avg_ace,
  NULL::DOUBLE AS avg_df, NULL::DOUBLE AS avg_bp_faced, NULL::DOUBLE AS avg_bp_saved, NULL::DOUBLE AS relative_first_in,
  NULL::DOUBLE AS relative_first_won, NULL::DOUBLE AS relative_second_won, NULL::DOUBLE AS relative_avg_ace,
  NULL::DOUBLE AS relative_avg_df, NULL::DOUBLE AS relative_bp_faced, NULL::DOUBLE AS relative_bp_saved,
  NULL::DOUBLE AS overall_wr, NULL::DOUBLE AS hard_court_wr, NULL::DOUBLE AS grass_court_wr,
  NULL::DOUBLE AS clay_court_wr, NULL::DOUBLE AS carpet_court_wr
FROM (
  SELECT *, regexp_replace(coalesce(name_first, '') || ' ' || coalesce(name_last, ''), '^\s+|\s+$', '', 'g') AS name
  FROM player_register
) WHERE length(name) > 0
