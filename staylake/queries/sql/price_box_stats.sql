-- reads: gold_earnings_summary
WITH boxes AS (
    SELECT city_name, neighbourhood, count(price_float) AS n,
           quantile_cont(price_float, 0.25) AS q1, quantile_cont(price_float, 0.5) AS median,
           quantile_cont(price_float, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM gold_earnings_summary
    GROUP BY city_name, neighbourhood
)
SELECT city_name, neighbourhood, n, q1, median, q3,
       min(price_float) FILTER (price_float >= low) AS whisker_low,
       max(price_float) FILTER (price_float <= high) AS whisker_high,
       count(*) FILTER (price_float < low) AS outliers_low,
       count(*) FILTER (price_float > high) AS outliers_high
FROM boxes JOIN gold_earnings_summary USING (city_name, neighbourhood)
WHERE n > 0
GROUP BY ALL
