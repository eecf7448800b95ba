SELECT round_even(latitude / 5, 0) * 5 + 0 AS lat, round_even(longitude / 5, 0) * 5 + 0 AS lon, seasonal_index,
       count(*) AS reading_count,
       avg(microplastic_concentration) AS avg_concentration,
       quantile_cont(microplastic_concentration, 0.5) AS median_concentration,
       quantile_cont(microplastic_concentration, 0.8) AS p80_concentration,
       avg((microplastic_concentration > (FROM $exact_threshold))::INTEGER) AS hotspot_ratio
FROM $filled_readings
GROUP BY lat, lon, seasonal_index
