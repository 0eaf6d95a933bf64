WITH known AS {known_container_codes}
SELECT container_id, code, false AS is_new FROM known
UNION ALL
SELECT category, (SELECT count(*) FROM known) + row_number() OVER (ORDER BY code) - 1, true
FROM {first_seen_dictionaries}
WHERE column_name = 'container_id' AND category NOT IN (SELECT container_id FROM known)
