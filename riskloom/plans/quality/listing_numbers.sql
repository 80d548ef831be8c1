SELECT listing_id, column_name, x
FROM (SELECT * REPLACE (wheel_count::DOUBLE AS wheel_count) FROM vehicle_listings)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (
    wheelbase, width, curb_weight, engine_size, horsepower, fuel_economy, wheel_count, units_sold,
    resale_value, price))
