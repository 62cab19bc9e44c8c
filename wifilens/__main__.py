"""Run one job from the command line: ``python -m wifilens <module>.<job> <data_dir> [rows]``.

Example: ``python -m wifilens batch.daily_batch_run /data/wifi`` or
``python -m wifilens portal.normal_outcomes_day /data/wifi 20``.
"""

from __future__ import annotations

import importlib
import sys

from .session import build_session


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    module_name, _, job_name = argv[0].rpartition(".")
    job = getattr(importlib.import_module(f"wifilens.plans.{module_name}"), job_name)
    spark = build_session()
    result = job(spark, argv[1])
    result.show(int(argv[2]) if len(argv) > 2 else 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
