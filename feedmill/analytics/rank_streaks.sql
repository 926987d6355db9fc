WITH steps AS (
    SELECT *, week_date - lag(week_date) OVER (PARTITION BY field_id, uid ORDER BY week_date) AS step
    FROM {{weekly_standings}}
), runs AS (
    SELECT *, count(*) FILTER (step <> 7) OVER (PARTITION BY field_id, uid ORDER BY week_date) AS run
    FROM steps
)
SELECT field_id, uid, min(week_date) AS first_week, max(week_date) AS last_week, count(*) AS weeks,
       min(curr_rank) AS best_rank,
       arg_min(curr_rank, week_date) - arg_max(curr_rank, week_date) AS places_gained,
       avg(score) AS mean_score
FROM runs
GROUP BY field_id, uid, run
