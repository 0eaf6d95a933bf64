SELECT file_line, file_name, frozen_placement_id, coalesce(frozen_content_id, 0) AS frozen_content_id,
       coalesce(guarantee_percentage, 0) AS guarantee_percentage, coalesce(created_by, '0') AS created_by
FROM {checked_lines}
WHERE layout = 'placement' AND status = 'good'
