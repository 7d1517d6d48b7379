"""Entry point for running the corpus CLI with ``python -m scorewright.llm`` or ``spark-submit``."""

from scorewright.llm.cli import main

if __name__ == "__main__":
    main()
