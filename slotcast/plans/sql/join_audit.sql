WITH after1 AS (SELECT frozen_placement_id
                FROM placement_metrics JOIN placement_properties USING (frozen_placement_id)),
     after2 AS (SELECT frozen_content_id, creative_id FROM after1 JOIN placement_metadata USING (frozen_placement_id)),
     after3 AS (SELECT creative_id FROM after2 JOIN content_metadata USING (frozen_content_id)),
     after4 AS (SELECT creative_id FROM after3 JOIN creative_metadata USING (creative_id)),
steps(step, joined_table, rows_in, rows_unmatched, rows_out) AS (
    SELECT 1, 'placement_properties', (SELECT count(*) FROM placement_metrics), count(*), (SELECT count(*) FROM after1)
    FROM placement_metrics ANTI JOIN placement_properties USING (frozen_placement_id)
    UNION ALL
    SELECT 2, 'placement_metadata', (SELECT count(*) FROM after1), count(*), (SELECT count(*) FROM after2)
    FROM after1 ANTI JOIN placement_metadata USING (frozen_placement_id)
    UNION ALL
    SELECT 3, 'content_metadata', (SELECT count(*) FROM after2), count(*), (SELECT count(*) FROM after3)
    FROM after2 ANTI JOIN content_metadata USING (frozen_content_id)
    UNION ALL
    SELECT 4, 'creative_metadata', (SELECT count(*) FROM after3), count(*), (SELECT count(*) FROM after4)
    FROM after3 ANTI JOIN creative_metadata USING (creative_id)
)
SELECT step, joined_table, rows_in, rows_unmatched, rows_out - rows_in + rows_unmatched AS rows_added, rows_out
FROM steps
