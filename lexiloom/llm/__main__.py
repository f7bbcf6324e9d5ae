"""Entry point for ``python -m lexiloom.llm`` and for ``spark-submit``."""

from lexiloom.llm.commands import main

if __name__ == "__main__":
    main()
