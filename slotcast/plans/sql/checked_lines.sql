-- Every extract line with its typed fields and the count that it belongs to.
WITH split AS (
    SELECT *,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN
               [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
                FOR field IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)]
           END AS fields,
           layout = 'daily' AND file_line = min(file_line) OVER (PARTITION BY file_name, layout) AS is_header
    FROM extract_lines
),
usable_headers AS (
    SELECT file_name, fields AS header FROM split
    WHERE is_header
      AND list_sort([name FOR name IN fields IF name IN ('frozen_placement_id', 'impressions', 'metrics_day')])
          = ['frozen_placement_id', 'impressions', 'metrics_day']
),
named AS (
    SELECT split.*,
           [if(field IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL'), NULL, field)
            FOR field IN fields] AS texts,
           CASE layout
               WHEN 'daily' THEN header
               WHEN 'hourly' THEN ['frozen_placement_id', 'impressions', 'metrics_hour']
               WHEN 'hourly_swapped' THEN ['frozen_placement_id', 'metrics_hour', 'impressions']
               WHEN 'placement' THEN ['frozen_placement_id', 'frozen_content_id', 'guarantee_percentage', 'created_by']
               WHEN 'content' THEN ['frozen_content_id', 'component_name', 'component_namespace', 'created_by']
           END AS names
    FROM split LEFT JOIN usable_headers USING (file_name)
),
picked AS (
    SELECT *,
           texts[list_position(names, 'frozen_placement_id')] AS placement_text,
           texts[list_position(names, 'impressions')] AS count_text,
           texts[list_position(names, 'metrics_day')] AS day_text,
           if(layout = 'daily', NULL, texts[list_position(names, 'frozen_content_id')]) AS content_text,
           if(layout = 'daily', NULL, texts[list_position(names, 'metrics_hour')]) AS hour_text,
           if(layout = 'daily', NULL, texts[list_position(names, 'guarantee_percentage')]) AS guarantee_text
    FROM named
),
typed AS (
    SELECT *,
           if(regexp_full_match(placement_text, '-?\d{1,18}'), try_cast(placement_text AS BIGINT), NULL)
               AS frozen_placement_id,
           if(regexp_full_match(content_text, '-?\d{1,18}'), try_cast(content_text AS BIGINT), NULL)
               AS frozen_content_id,
           if(regexp_full_match(count_text, '-?\d{1,18}'), try_cast(count_text AS BIGINT), NULL) AS impressions,
           if(regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text[1:4] <> '0000',
              try_cast(day_text AS DATE), NULL) AS metrics_day,
           if(regexp_full_match(hour_text, '\d{4} \d\d \d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d:\d\d)?')
              AND hour_text[1:4] <> '0000', try_strptime(hour_text[1:19], '%Y %m %d %H:%M:%S'), NULL) AS metrics_hour,
           CASE WHEN guarantee_text = 'missing' THEN 0
                WHEN regexp_full_match(guarantee_text, '-?\d+(\.\d+)?') THEN
                    if(isfinite(try_cast(guarantee_text AS DOUBLE)), try_cast(guarantee_text AS DOUBLE), 0)
           END AS guarantee_percentage
    FROM picked
)
SELECT file_line, file_name, layout, frozen_placement_id, frozen_content_id, impressions, metrics_day, metrics_hour,
       guarantee_percentage,
       texts[list_position(names, 'component_name')] AS component_name,
       texts[list_position(names, 'component_namespace')] AS component_namespace,
       texts[list_position(names, 'created_by')] AS created_by,
       CASE WHEN is_header THEN 'header'
            WHEN line_text = '' THEN 'blank'
            WHEN names IS NULL OR fields IS NULL OR len(fields) <> len(names) THEN 'malformed'
            WHEN if(layout = 'content', frozen_content_id, frozen_placement_id) IS NULL
                 OR (content_text IS NOT NULL AND frozen_content_id IS NULL)
                 OR (count_text IS NOT NULL AND impressions IS NULL)
                 OR (day_text IS NOT NULL AND metrics_day IS NULL)
                 OR (hour_text IS NOT NULL AND metrics_hour IS NULL)
                 OR (guarantee_text IS NOT NULL AND guarantee_percentage IS NULL) THEN 'bad_value'
            ELSE 'good' END AS status
FROM typed
