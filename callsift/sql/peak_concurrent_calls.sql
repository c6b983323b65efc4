-- Calls in progress at each hour's beginning and at each start of a call; the highest number per hour.
WITH timed AS (SELECT start_time, end_time FROM loaded_calls WHERE end_time > start_time),
hours AS (SELECT DISTINCT date_trunc('hour', start_time)::TIMESTAMP AS hour_start FROM timed),
moments AS (SELECT hour_start, hour_start AS moment FROM hours
            UNION SELECT date_trunc('hour', start_time)::TIMESTAMP, start_time FROM timed),
busy AS (SELECT hour_start, moment, count(start_time) AS calls FROM moments LEFT JOIN timed ON start_time <= moment AND end_time > moment GROUP BY hour_start, moment)
SELECT hour_start, max(calls) AS peak_calls, arg_min(moment, (-calls, moment)) AS peak_at FROM busy GROUP BY hour_start
