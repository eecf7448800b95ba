SELECT * FROM $zone_aggregates
