WITH per_sample AS (
    SELECT lab_id, sample_id, count(*) AS readings, avg(reading.critical_temp - sample.critical_temp) AS gap
    FROM (SELECT DISTINCT ON (reading_id) * FROM temp_readings) AS reading
    JOIN material_properties AS sample USING (sample_id)
    WHERE lab_id IS NOT NULL AND isfinite(reading.critical_temp) AND isfinite(sample.critical_temp)
    GROUP BY lab_id, sample_id
)
SELECT lab_id,
       CAST(sum(readings) AS BIGINT) AS n_readings,
       count(*) AS n_samples,
       avg(gap) AS mean_offset,
       stddev_samp(gap) / sqrt(count(*)) AS std_error,
       median(gap) AS median_offset
FROM per_sample
GROUP BY lab_id
