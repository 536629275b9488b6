"""Price, station and feed health analytics, implemented as DataFrame transformations.

A ``daily`` argument must have one price per listed station, named fuel and day, joined with the station's
directory entry. A window partitioned by station and fuel therefore has at most one row per day.
"""

MARKET_DAY = ("fuel_type", "price_date")
