SELECT feature,
       CAST(CASE WHEN x_span > 0 THEN least(floor(50 * x / x_span) + 1, 50) ELSE 1 END AS INTEGER) AS x_bin,
       CAST(CASE WHEN y_span > 0 THEN least(floor(50 * y / y_span) + 1, 50) ELSE 1 END AS INTEGER) AS y_bin,
       count(*) AS n
FROM (
    SELECT feature,
           feature_value - min(feature_value) OVER chart AS x,
           max(feature_value) OVER chart - min(feature_value) OVER chart AS x_span,
           critical_temp - min(critical_temp) OVER chart AS y,
           max(critical_temp) OVER chart - min(critical_temp) OVER chart AS y_span
    FROM points
    WINDOW chart AS (PARTITION BY feature)
)
GROUP BY ALL
