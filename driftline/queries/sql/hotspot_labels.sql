SELECT reading_id, microplastic_concentration, (FROM $exact_threshold) AS hotspot_threshold,
       (microplastic_concentration > (FROM $exact_threshold))::INTEGER AS hotspot
FROM $filled_readings
