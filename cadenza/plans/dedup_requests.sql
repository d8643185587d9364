-- One row per request id.
SELECT DISTINCT * FROM requests
