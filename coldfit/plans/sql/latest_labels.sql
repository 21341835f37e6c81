SELECT sample_id, reading_id, measured_at, critical_temp, count(*) OVER (PARTITION BY sample_id) AS n_readings
FROM (SELECT DISTINCT reading_id, sample_id, measured_at, critical_temp FROM temp_readings)
WHERE sample_id IS NOT NULL AND measured_at IS NOT NULL AND isfinite(critical_temp)
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY measured_at DESC, reading_id DESC) = 1
