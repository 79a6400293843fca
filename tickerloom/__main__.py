"""Makes ``python -m tickerloom`` run the command line."""

from tickerloom.cli import main

if __name__ == "__main__":
    main()
