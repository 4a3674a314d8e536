SELECT reading_id, meter_id, city, area, starts_with(meter_id, id_prefix) AS prefix_matches FROM readings
