WITH rows AS {classified_rows},
     classes AS (SELECT run_name, chunk_no, actual AS class FROM rows
                 UNION SELECT run_name, chunk_no, predicted FROM rows)
SELECT run_name, chunk_no, actual, predicted, count(prediction) AS n
FROM (SELECT run_name, chunk_no, class AS actual FROM classes)
JOIN (SELECT run_name, chunk_no, class AS predicted FROM classes) USING (run_name, chunk_no)
LEFT JOIN rows USING (run_name, chunk_no, actual, predicted)
GROUP BY run_name, chunk_no, actual, predicted
