SELECT file_line, file_name, frozen_content_id, component_name, component_namespace, created_by
FROM {checked_lines}
WHERE layout = 'content' AND status = 'good'
