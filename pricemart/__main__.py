"""CLI entry point for ``python -m pricemart`` and ``spark-submit pricemart/__main__.py``."""

from pricemart.cli import main

if __name__ == "__main__":
    main()
