SELECT median((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END)) AS median_height, count((CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END)) AS known_heights
FROM player_register
