"""Entry point for `python -m farewright` and `spark-submit farewright/__main__.py`."""

from farewright.cli import main

if __name__ == "__main__":
    main()
