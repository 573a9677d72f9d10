SELECT player_id, CASE WHEN hand = 'R' THEN 1 ELSE 0 END AS hand_flag FROM player_register
