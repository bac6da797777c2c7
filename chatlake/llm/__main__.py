"""The entry point for ``python -m chatlake.llm`` and for ``spark-submit``."""

from chatlake.llm.cli import main

if __name__ == "__main__":
    main()
