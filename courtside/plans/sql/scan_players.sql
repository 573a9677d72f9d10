SELECT player_id, name_first, name_last, hand, (CASE WHEN CAST(height AS VARCHAR) = 'nan' THEN NULL ELSE height END) AS height FROM player_register
