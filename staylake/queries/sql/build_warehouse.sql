-- reads: bronze_listings, silver_calendar, silver_dimensions, silver_dates, silver_neighbourhoods
-- reads: silver_host_details, silver_host_activity, silver_listings, gold_listings_aggregated
-- reads: gold_earnings_summary, gold_recommendations
SELECT 'bronze' AS layer, 'listings_raw' AS table_name, count(*) AS row_count FROM bronze_listings
UNION ALL SELECT 'silver', 'calendar', count(*) FROM silver_calendar
UNION ALL SELECT 'silver', 'city', count(*) FROM silver_dimensions WHERE dimension = 'city'
UNION ALL SELECT 'silver', 'property_types', count(*) FROM silver_dimensions
          WHERE dimension = 'property_type'
UNION ALL SELECT 'silver', 'room_types', count(*) FROM silver_dimensions
          WHERE dimension = 'room_type'
UNION ALL SELECT 'silver', 'dates', count(*) FROM silver_dates
UNION ALL SELECT 'silver', 'neighbourhoods', count(*) FROM silver_neighbourhoods
UNION ALL SELECT 'silver', 'host_details', count(*) FROM silver_host_details
UNION ALL SELECT 'silver', 'host_activity', count(*) FROM silver_host_activity
UNION ALL SELECT 'silver', 'listings', count(*) FROM silver_listings
UNION ALL SELECT 'gold', 'listings_aggregated', count(*) FROM gold_listings_aggregated
UNION ALL SELECT 'gold', 'earnings_summary', count(*) FROM gold_earnings_summary
UNION ALL SELECT 'gold', 'recommendations_summary', count(*) FROM gold_recommendations
