"""A sample feed small enough to verify by hand. All stations and companies are fictional."""

LOADED_AT = "2026-08-09 12:00:00"

TABLES = {
    "stations_raw": [
        (
            "a",
            "1001",
            "Acme",
            "1",
            "Acme Central",
            "1 Main St, Town ST 2000",
            "-33.8688",
            "151.2093",
            LOADED_AT,
        ),
        (
            "b",
            " 1002 ",
            " acme ",
            "1",
            "Acme South",
            "2 Main St, Town ST 2000",
            "-33.88",
            "151.2",
            LOADED_AT,
        ),
        (
            "c",
            "1003",
            "Zed",
            "2",
            "Zed West",
            "3 High St, Westville ST 2150",
            "-33.815",
            "151.001",
            LOADED_AT,
        ),
        (
            "d",
            "1004",
            "Zed",
            "2",
            "Zed Nowhere",
            "4 High St, Westville ST 2150",
            "n/a",
            "12345.6",
            LOADED_AT,
        ),
    ],
    "prices_raw": [
        ("1001", "U91", 185.9, "06/08/2026 08:00:00", LOADED_AT),
        ("1001", "U91", 179.95, "06/08/2026 18:00:00", LOADED_AT),
        ("1001", "U91", 0, "06/08/2026 20:00:00", LOADED_AT),
        (" 1002", "U91 ", 175.9, "06/08/2026 09:00:00", LOADED_AT),
        ("1001", "U91", 181.9, "07/08/2026 07:00:00", LOADED_AT),
        ("1001", "U91", 169.9, "09/08/2026 07:00:00", LOADED_AT),
        ("1002", "U91", 169.9, "09/08/2026 08:00:00", LOADED_AT),
        ("1003", "U91", 174.9, "09/08/2026 09:00:00", LOADED_AT),
        ("1003", "E10", 159.9, "07/08/2026 09:00:00", LOADED_AT),
        ("1003", "ZZZ", 100.0, "09/08/2026 09:00:00", LOADED_AT),
        ("9999", "U91", 150.0, "09/08/2026 09:00:00", LOADED_AT),
        ("1004", "U91", 140.0, "31/02/2026 09:00:00", LOADED_AT),
        ("1004", "U91", None, "09/08/2026 10:00:00", LOADED_AT),
    ],
    "fuel_types": [("U91", "Unleaded", "Standard"), ("E10", "Ethanol", "Standard")],
    "brand_entities": [
        ("Acme", "00000000000", "ACME, LTD", "Company", "HIGH", "EXACT", False)
    ],
}
