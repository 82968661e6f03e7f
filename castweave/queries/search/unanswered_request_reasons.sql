-- uses: catalog_paths, connected_components
SELECT request_id, source_id, target_id,
       CASE WHEN one.component_id = other.component_id THEN 'too_far' ELSE 'not_connected' END AS reason
FROM catalog_paths
JOIN connected_components one ON one.person_id = source_id
JOIN connected_components other ON other.person_id = target_id
WHERE status = 'no_path'
