-- Opens box_stats.sql and box_outliers.sql: each plotted sample beside its group's quartiles and fences.
WITH plotted AS (
    SELECT sample_id, material_id, number_of_elements, critical_temp
    FROM material_properties
    WHERE number_of_elements IS NOT NULL AND isfinite(critical_temp)
), quartiles AS (
    SELECT number_of_elements,
           quantile_cont(critical_temp, 0.25) AS q1,
           quantile_cont(critical_temp, 0.5) AS median,
           quantile_cont(critical_temp, 0.75) AS q3
    FROM plotted
    GROUP BY number_of_elements
), fenced AS (
    SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high,
           critical_temp BETWEEN low - 1e-9 AND high + 1e-9 AS inside
    FROM plotted JOIN quartiles USING (number_of_elements)
)
