SELECT 'projects' AS table_name, project_id AS row_id FROM projects WHERE status = 'completed'
UNION ALL
SELECT 'assignments', a.assignment_id FROM assignments a
WHERE a.project_id IN (SELECT project_id FROM projects WHERE status = 'completed')
