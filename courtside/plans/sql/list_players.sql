SELECT row_number() OVER (ORDER BY name) AS position, name FROM roster
