-- uses: station_snapshot
SELECT * FROM station_snapshot
