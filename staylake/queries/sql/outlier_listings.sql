-- reads: gold_earnings_summary
WITH scored AS (
    SELECT id, season,
           (price_float - avg(price_float) OVER ()) / nullif(stddev_pop(price_float) OVER (), 0)
               AS price_z,
           (bedrooms - avg(bedrooms) OVER ()) / nullif(stddev_pop(bedrooms) OVER (), 0)
               AS bedrooms_z,
           coalesce(abs(price_z) > 2.5 OR abs(bedrooms_z) > 2.5, false) AS row_outlier
    FROM gold_earnings_summary
)
SELECT *, bool_or(row_outlier) OVER (PARTITION BY id) AS listing_outlier FROM scored
