-- One row per request id: the first sighting of each.
SELECT DISTINCT * FROM requests
