"""CLI entry point for the corpus jobs: ``python -m pricemart.llm --help``."""

from pricemart.cli import main
from pricemart.llm import jobs

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        program="pricemart.llm",
    )
