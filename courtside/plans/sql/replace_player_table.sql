SELECT row_number() OVER (ORDER BY player_id) AS id, name, CASE WHEN hand = 'R' THEN 1 ELSE 0 END AS hand,
  coalesce(floor((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END))::DOUBLE, (SELECT median((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END)) FROM player_register)) AS height
FROM (
  SELECT *, regexp_replace(coalesce(name_first, '') || ' ' || coalesce(name_last, ''), '^\s+|\s+$', '', 'g') AS name
  FROM player_register
) WHERE length(name) > 0
