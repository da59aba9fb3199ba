-- The centre of each market.
SELECT city_name, north::DOUBLE AS center_latitude, east::DOUBLE AS center_longitude
FROM (VALUES
    ('Barcelona', 41.3851, 2.1734),
    ('Euskadi', 42.9896, -2.6189),
    ('Girona', 41.9818, 2.8237),
    ('Madrid', 40.4168, -3.7038),
    ('Malaga', 36.7213, -4.4213),
    ('Mallorca', 39.6953, 3.0176),
    ('Menorca', 39.8895, 4.2642),
    ('Sevilla', 37.3891, -5.9845),
    ('Valencia', 39.4699, -0.3763)
) centers(city_name, north, east)
