SELECT dataset, line_id, file_name, line_no, reason,
       CASE reason WHEN 'bad_id' THEN names[1] WHEN 'bad_number' THEN names[fault] END AS bad_column
FROM classified
WHERE reason IS NOT NULL
