WITH rows AS (FROM {control_rows} JOIN (SELECT metric_line, extract_name FROM placement_metrics) USING (metric_line)),
cells AS (
    UNPIVOT (SELECT extract_name, COLUMNS(['impressions', 'guarantee_percentage', 'container_id_label'])::DOUBLE FROM rows)
    ON COLUMNS(* EXCLUDE extract_name) INTO NAME column_name VALUE number
    UNION ALL BY NAME
    FROM (UNPIVOT (SELECT * EXCLUDE (metric_line, property_line, impressions, guarantee_percentage, container_id_label)
                   FROM rows)
          ON COLUMNS(* EXCLUDE extract_name) INTO NAME column_name VALUE text)
),
counts AS (
    SELECT extracts.extract_name, column_name, number, text,
           count_if(cells.extract_name = extracts.extract_name) AS own,
           count_if(cells.extract_name < extracts.extract_name) AS earlier
    FROM (SELECT DISTINCT extract_name FROM rows) AS extracts JOIN cells ON cells.extract_name <= extracts.extract_name
    GROUP BY ALL
),
gaps AS (
    SELECT *, sum(own) OVER sides AS n, sum(earlier) OVER sides AS n_earlier,
           abs(own / n - earlier / nullif(n_earlier, 0)) AS gap,
           abs(sum(own) OVER rising / n - sum(earlier) OVER rising / nullif(n_earlier, 0)) AS running_gap
    FROM counts
    WINDOW sides AS (PARTITION BY extract_name, column_name),
           rising AS (PARTITION BY extract_name, column_name ORDER BY number)
)
SELECT extract_name, column_name, n::BIGINT AS n, n_earlier::BIGINT AS n_earlier,
       if(count(number) > 0, max(running_gap), sum(gap) / 2) AS distance,
       sum(if(earlier = 0, own, 0))::BIGINT AS unseen_rows
FROM gaps
GROUP BY extract_name, column_name, n, n_earlier
