-- uses: payload_elements, prices_for_station, prices_nearby, prices_for_location
SELECT 'stations' AS output_name, 'csv' AS file_format, count(*) AS row_count
FROM payload_elements WHERE endpoint = 'reference'
UNION ALL SELECT 'prices', 'csv', count(*) FROM payload_elements WHERE endpoint = 'prices'
UNION ALL SELECT 'prices_new', 'json', count(*) FROM payload_elements WHERE endpoint = 'prices_new'
UNION ALL SELECT 'prices_station', 'json', count(*) FROM prices_for_station
UNION ALL SELECT 'prices_nearby', 'json', count(*) FROM prices_nearby
UNION ALL SELECT 'prices_location', 'json', count(*) FROM prices_for_location
