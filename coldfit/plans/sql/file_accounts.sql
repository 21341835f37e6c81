SELECT file_name,
       count(*) FILTER (loaded) AS n_loaded,
       count(*) FILTER (loaded AND list_count(cells[2:88]) = 87) AS n_complete,
       count(reason) AS n_rejected,
       count(*) FILTER (skipped) AS n_skipped
FROM classified
WHERE dataset = 'compositions'
GROUP BY file_name
