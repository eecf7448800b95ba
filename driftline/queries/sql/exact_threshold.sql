-- The smallest concentration with three quarters of the readings at or below it.
SELECT quantile_disc(microplastic_concentration, 0.75) AS hotspot_threshold FROM $filled_readings
