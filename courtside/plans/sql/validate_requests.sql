SELECT request_id,
  CASE WHEN p1 IS NULL OR p1 = '' OR p2 IS NULL OR p2 = '' OR surface IS NULL OR surface = '' THEN FALSE
       WHEN p1 = p2 THEN FALSE ELSE TRUE END AS valid,
  CASE WHEN p1 IS NULL OR p1 = '' OR p2 IS NULL OR p2 = '' OR surface IS NULL OR surface = ''
       THEN 'Missing required fields: p1, p2, surface'
       WHEN p1 = p2 THEN 'same player' END AS error
FROM predict_requests
