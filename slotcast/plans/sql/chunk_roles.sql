WITH chunks AS (
    SELECT chunk_no, count(*) AS n, count(*) FILTER (weblab = 'missing') AS n_control,
           sum(count(*)) OVER () / 1000 AS chunk_count
    FROM {chunk_numbers} JOIN placement_properties USING (property_line)
    GROUP BY chunk_no
)
SELECT chunk_no, n, n_control,
       CASE WHEN chunk_no < chunk_count THEN 'train' WHEN chunk_no > chunk_count THEN 'validate' ELSE 'unused' END
           AS continuous,
       if(chunk_no % 10 = 0, 'validate', 'train') AS mod10,
       if(chunk_no <= floor(0.75 * chunk_count), 'train', 'validate') AS prefix75,
       chunk_no <= 11 AS in_early_stop
FROM chunks
