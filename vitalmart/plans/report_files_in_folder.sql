-- Report files directly inside landing/reports with a .pdf name.
SELECT path, substr(path, length('landing/reports/') + 1) AS file_name, length, content, patient_id,
       timezone('UTC', modified_at) AS modified_at
FROM report_files
WHERE starts_with(path, 'landing/reports/') AND NOT contains(substr(path, length('landing/reports/') + 1), '/')
  AND ends_with(path, '.pdf')
