-- The price bands with their bounds; the lower one is inclusive.
SELECT * FROM (VALUES
    (1, 'Extremely Cheap (<$20)', '-inf'::DOUBLE, 20),
    (2, 'Very Cheap ($20-$50)', 20, 50),
    (3, 'Cheap ($50-$100)', 50, 100),
    (4, 'Moderate ($100-$200)', 100, 200),
    (5, 'Expensive ($200-$300)', 200, 300),
    (6, 'Very Expensive (>$300)', 300, 'inf'::DOUBLE)
) bands(band_rank, price_range, lowest, below)
