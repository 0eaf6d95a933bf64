WITH rows AS {classified_rows},
     classes AS (SELECT run_name, actual AS class FROM rows UNION SELECT run_name, predicted FROM rows)
SELECT run_name, actual, predicted, count(prediction) AS n
FROM (SELECT run_name, class AS actual FROM classes)
JOIN (SELECT run_name, class AS predicted FROM classes) USING (run_name)
LEFT JOIN rows USING (run_name, actual, predicted)
GROUP BY run_name, actual, predicted
