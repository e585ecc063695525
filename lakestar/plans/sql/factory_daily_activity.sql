-- Daily starts, ends and failures per data factory; repeated deliveries count once.
SELECT CAST(event_time AS DATE) AS day, data_factory,
       count(*) FILTER (WHERE kind = 'start') AS starts,
       count(*) FILTER (WHERE kind = 'end') AS ends,
       count(*) FILTER (WHERE kind = 'end' AND lower(trim(status)) = 'failed') AS failures
FROM (SELECT DISTINCT * FROM run_events) GROUP BY 1, 2
