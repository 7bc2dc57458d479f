"""Distribute this package to the executors so that it does not need to be installed on them."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from gridtide import filesystem
from gridtide.sinks.scratch import create_scratch_folder

_ARCHIVE = "gridtide-library.zip"
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip this package and make it importable on the executors. Later calls in the same application are no-ops."""
    with _shipping_lock:
        if any(path.endswith(_ARCHIVE) for path in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).parent
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{create_scratch_folder(spark, 'library')}/{_ARCHIVE}"
        filesystem.create_file(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)
