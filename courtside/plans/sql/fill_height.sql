SELECT player_id, coalesce(floor((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END))::DOUBLE,
  (SELECT median((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END)) FROM player_register)) AS height
FROM player_register
