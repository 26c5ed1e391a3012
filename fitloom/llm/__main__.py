"""Entry point for ``python -m fitloom.llm JOB``."""

from fitloom.cli import main
from fitloom.llm import jobs
from fitloom.llm.text_arrays import BATCH_BYTES, BATCH_SETTING

if __name__ == "__main__":
    main(
        jobs={name: getattr(jobs, name) for name in jobs.__all__},
        settings={BATCH_SETTING: BATCH_BYTES},
    )
