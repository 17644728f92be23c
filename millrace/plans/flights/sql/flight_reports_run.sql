-- uses: flights_top_tails.sql
-- uses: flights_top_routes.sql
-- uses: flights_long_delay_stats.sql
-- uses: flights_dashboard.sql
-- uses: carrier_dashboard.sql
SELECT 'flights_top_tails' AS report, count(*) AS row_count FROM flights_top_tails
UNION ALL SELECT 'flights_top_routes', count(*) FROM flights_top_routes
UNION ALL SELECT 'flights_long_delay_stats', count(*) FROM flights_long_delay_stats
UNION ALL SELECT 'flights_dashboard', count(*) FROM flights_dashboard
UNION ALL SELECT 'carrier_dashboard', count(*) FROM carrier_dashboard
