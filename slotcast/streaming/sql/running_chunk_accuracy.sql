SELECT *, (sum(n) OVER so_far)::BIGINT AS running_n, sum(correct) OVER so_far / sum(n) OVER so_far AS running_accuracy,
       avg(accuracy) OVER so_far AS running_mean_accuracy
FROM {chunk_accuracy}
WINDOW so_far AS (PARTITION BY run_name ORDER BY chunk_no)
