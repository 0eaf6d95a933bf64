-- The report of every chunk, and under a null chunk_no that of the whole run.
WITH rows AS (SELECT run_name, unnest([chunk_no, NULL]) AS chunk, actual, predicted FROM {classified_rows}),
sides AS (SELECT *, unnest(list_distinct([actual, predicted])) AS class FROM rows),
classes AS (
    SELECT run_name, chunk, class,
           coalesce(avg((actual = class)::INT) FILTER (predicted = class), 0) AS p,
           coalesce(avg((predicted = class)::INT) FILTER (actual = class), 0) AS r,
           if(p + r = 0, 0, 2 * p * r / (p + r)) AS f,
           count(*) FILTER (actual = class) AS n
    FROM sides GROUP BY run_name, chunk, class
),
entries(run_name, chunk_no, entry, precision_score, recall_score, f1_score, support) AS (
    SELECT run_name, chunk, class::VARCHAR, p, r, f, n FROM classes
    UNION ALL
    SELECT run_name, chunk, 'accuracy', avg((actual = predicted)::INT) AS share, share, share, count(*)
    FROM rows GROUP BY run_name, chunk
    UNION ALL
    SELECT run_name, chunk, 'macro avg', avg(p), avg(r), avg(f), sum(n)::BIGINT FROM classes GROUP BY run_name, chunk
    UNION ALL
    SELECT run_name, chunk, 'weighted avg', sum(n * p) / sum(n), sum(n * r) / sum(n), sum(n * f) / sum(n),
           sum(n)::BIGINT
    FROM classes GROUP BY run_name, chunk
)
SELECT * FROM entries
