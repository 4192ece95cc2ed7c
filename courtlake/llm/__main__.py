"""Run one operator on a corpus folder: `python -m courtlake.llm <job> <corpus> <output>`."""

from courtlake.llm.cli import main

if __name__ == "__main__":
    main()
