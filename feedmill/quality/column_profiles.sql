-- One row for each column of the table named described.
SELECT column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_values
FROM (
    UNPIVOT (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS "\0" FROM described)
    ON COLUMNS(*) INTO NAME column_name VALUE counts
)
