"""User mapping functions with a set-up and tear-down per task.

``map_with_lifecycle`` runs ``setup`` once in each task before its first
batch, maps Arrow batches with the user function, and runs ``teardown`` once
after the last batch, also when the task fails, so per-task resources such as
connections or loaded models are opened and closed exactly once per task.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.session import ship_package


def map_with_lifecycle(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch, Any, Any], pa.RecordBatch],
    schema: StructType | str,
    setup: Callable[[Any], Any] | None = None,
    teardown: Callable[[Any, Any], None] | None = None,
) -> DataFrame:
    """Map ``df`` batch by batch with ``fn(batch, task_context, state)``.

    ``setup(task_context)`` returns the per-task state handed to ``fn`` and to
    ``teardown(task_context, state)``.
    """
    ship_package(df.sparkSession)

    def run(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        state = setup(ctx) if setup else None
        try:
            for batch in batches:
                yield fn(batch, ctx, state)
        finally:
            if teardown:
                teardown(ctx, state)

    return df.mapInArrow(run, schema)
