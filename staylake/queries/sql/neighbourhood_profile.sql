-- reads: gold_earnings_summary
WITH moments AS (
    SELECT city_name, neighbourhood, count(*) AS n, avg(accommodates) AS avg_accommodates,
           avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms,
           avg(price_float) AS mean_price,
           -- The 0.975 quantile of Student's t for 1 to 29 degrees of freedom, then the normal one.
           coalesce([12.706204736, 4.302652730, 3.182446305, 2.776445105, 2.570581836,
                     2.446911851, 2.364624252, 2.306004135, 2.262157163, 2.228138852,
                     2.200985160, 2.178812830, 2.160368656, 2.144786688, 2.131449546,
                     2.119905299, 2.109815578, 2.100922040, 2.093024054, 2.085963447,
                     2.079613845, 2.073873068, 2.068657610, 2.063898562, 2.059538553,
                     2.055529439, 2.051830516, 2.048407142, 2.045229642][n - 1], 1.959963985)
               * coalesce(stddev_samp(price_float), 0) / sqrt(n) AS margin
    FROM gold_earnings_summary
    GROUP BY city_name, neighbourhood
)
SELECT * EXCLUDE (margin), mean_price - margin AS price_low, mean_price + margin AS price_high
FROM moments
