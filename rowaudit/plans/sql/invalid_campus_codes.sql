-- non-NULL campus matching no lookup value exactly
SELECT t.row_id, t.record_id, t.employee_id, t.campus
FROM timesheets t
WHERE t.campus IS NOT NULL AND NOT EXISTS (SELECT 1 FROM valid_campuses v WHERE v.campus = t.campus)
