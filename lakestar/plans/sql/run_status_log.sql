-- PipelineStatus rows: starts open runs, each end closes the newest earlier run of its
-- factory and pipeline (case and trailing spaces ignored); the last end wins.
WITH ev AS (SELECT DISTINCT * FROM run_events),
t AS (
  SELECT *, lower(rtrim(data_factory, ' ')) AS df, lower(rtrim(pipeline, ' ')) AS pl,
         CASE WHEN kind = 'start' AND length(data_factory) <= 20 AND length(pipeline) <= 30 THEN seq END AS open_id
  FROM ev),
s AS (
  SELECT *, max(open_id) OVER (PARTITION BY df, pl ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run_id
  FROM t),
e AS (
  SELECT run_id, arg_max(event_time, seq) AS end_time, arg_max(status, seq) AS status,
         arg_max(coalesce(error, chr(0)), seq) AS error
  FROM s WHERE kind = 'end' AND run_id IS NOT NULL GROUP BY run_id)
SELECT t.seq AS Id, t.data_factory AS DataFactory, t.pipeline AS Pipeline, t.event_time AS StartTime,
       e.end_time AS EndTime, e.status AS Status, substr(nullif(e.error, chr(0)), 1, 100) AS Error
FROM t LEFT JOIN e ON t.seq = e.run_id
WHERE t.open_id IS NOT NULL
