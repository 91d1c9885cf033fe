"""Entry point for ``python -m eventimpact.llm`` and for ``spark-submit``."""

from eventimpact.llm.cli import main

if __name__ == "__main__":
    main()
