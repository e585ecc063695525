-- Error messages grouped by pattern (each run of digits replaced by #).
SELECT regexp_replace(error, '[0-9]+', '#', 'g') AS pattern, count(*) AS events,
       count(DISTINCT (data_factory, pipeline)) AS pipelines, min(event_time) AS first_seen,
       max(event_time) AS last_seen, CAST(max(length(error)) AS INTEGER) AS max_length
FROM (SELECT DISTINCT * FROM run_events) WHERE kind = 'end' AND error IS NOT NULL GROUP BY 1
