-- row counts of the six stored tables
SELECT 'timesheets' AS table_name, count(*)::BIGINT AS row_count FROM timesheets
UNION ALL SELECT 'valid_campuses', count(*)::BIGINT FROM valid_campuses
UNION ALL SELECT 'employees', count(*)::BIGINT FROM employees
UNION ALL SELECT 'uploads', count(*)::BIGINT FROM uploads
UNION ALL SELECT 'upload_lines', count(*)::BIGINT FROM upload_lines
UNION ALL SELECT 'expectation_suite', count(*)::BIGINT FROM expectation_suite
