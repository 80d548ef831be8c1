SELECT listing_id, maker, body_type, age_range, horsepower, price FROM vehicle_listings
