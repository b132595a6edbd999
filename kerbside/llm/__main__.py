"""Entry point for running the corpus CLI with ``python -m kerbside.llm`` or ``spark-submit``."""

from kerbside.llm.cli import main

if __name__ == "__main__":
    main()
