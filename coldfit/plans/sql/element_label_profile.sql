WITH present AS (
    SELECT feature, quantity, critical_temp
    FROM (UNPIVOT material_compositions ON COLUMNS('^el_') INTO NAME feature VALUE quantity)
    WHERE isfinite(quantity) AND quantity > 0 AND isfinite(critical_temp)
)
SELECT feature, symbol,
       count(quantity) AS n_samples,
       avg(quantity) AS mean_quantity,
       avg(critical_temp) AS mean_temp,
       quantile_cont(critical_temp, 0.5) AS median_temp,
       max(critical_temp) AS max_temp
FROM chemical_elements LEFT JOIN present USING (feature)
GROUP BY feature, symbol
