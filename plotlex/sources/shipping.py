"""Distribute this package to the Python workers of a running application."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from plotlex.sources import paths
from plotlex.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to the executors via the shared directory, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source.relative_to(_PACKAGE_DIR.parent)), source.read_bytes()
                )
        zip_path = paths.join(
            create_scratch_dir(spark, "sources"), "plotlex-sources.zip"
        )
        paths.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
