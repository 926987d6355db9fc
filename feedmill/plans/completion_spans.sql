WITH covered AS (
    SELECT DISTINCT uid, stage, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS day
    FROM {{logged_work}}
), runs AS (
    SELECT *, day - row_number() OVER (PARTITION BY uid, stage ORDER BY day)::INTEGER AS run FROM covered
)
SELECT uid, stage, min(day) AS span_start, max(day) AS span_end, count(*)::INTEGER AS days,
       (min(day) - lag(max(day)) OVER (PARTITION BY uid, stage ORDER BY run) - 1)::INTEGER AS gap_before
FROM runs
GROUP BY uid, stage, run
