-- Requests logged after a later-timestamped request by over ten minutes.
WITH r AS (SELECT DISTINCT request_id, ts FROM requests),
p AS (SELECT request_id, ts, max(ts) OVER (ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT request_id, ts, (epoch_us(prior) - epoch_us(ts)) / 1e6 AS lateness_seconds
FROM p WHERE epoch_us(prior) - epoch_us(ts) > 600000000
