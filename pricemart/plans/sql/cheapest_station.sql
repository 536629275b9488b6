-- uses: latest_offers
SELECT * EXCLUDE (station_key, fueltype_key)
FROM latest_offers
QUALIFY price_per_litre_aud = min(price_per_litre_aud) OVER (PARTITION BY fueltype_name)
