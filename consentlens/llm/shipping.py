"""Makes this package importable in the tasks of a Spark application."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Sends the package's modules to the executors, once for each application.

    Tasks can then import it, and what a module remembers stays from task to task.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), f"{package.name}.zip")
    with zipfile.ZipFile(archive, "w") as file:
        for module in sorted(package.rglob("*.py")):
            file.write(module, module.relative_to(package.parent))
    context.addPyFile(archive)
    _shipped.add(context.applicationId)
