-- The bearer token of each request, or missing_token.
SELECT request_id,
       CASE WHEN starts_with("authorization", 'Bearer ') THEN split_part("authorization", ' ', 2) END AS token,
       CASE WHEN starts_with("authorization", 'Bearer ') THEN NULL ELSE 'missing_token' END AS reason
FROM requests
