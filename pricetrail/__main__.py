"""Entry point for `python -m pricetrail` and spark-submit."""

from pricetrail.cli import main

if __name__ == "__main__":
    main()
