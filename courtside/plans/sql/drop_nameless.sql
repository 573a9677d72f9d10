SELECT * FROM (
  SELECT player_id, regexp_replace(coalesce(name_first, '') || ' ' || coalesce(name_last, ''), '^\s+|\s+$', '', 'g') AS full_name
  FROM player_register
) WHERE length(full_name) > 0
