"""Command line: ``python -m postlytics.llm JOB INPUT_DIR [--output DIR]``."""

from postlytics import catalog
from postlytics.__main__ import main
from postlytics.llm import jobs

if __name__ == "__main__":
    main(offered=catalog.discover_jobs([jobs]))
