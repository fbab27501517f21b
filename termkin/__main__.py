"""Entry point for `python -m termkin` and for spark-submit."""

from termkin.cli import main

if __name__ == "__main__":
    main()
