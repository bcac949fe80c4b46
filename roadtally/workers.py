"""Make this package importable in the executors' Python workers."""

from __future__ import annotations

import zipfile
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

_distribution_lock = Lock()


def distribute_package(spark: SparkSession) -> None:
    """Distribute the package source to all executors once, so they do not need it installed.

    The archive is stored under the ``SparkFiles`` root, and Spark also serves it to executors added
    later. A package imported from an archive was already distributed with ``--py-files``.
    """
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    archive = Path(
        SparkFiles.getRootDirectory(), "shipped", f"{package_dir.name}-source.zip"
    )
    with _distribution_lock:
        if not package_dir.is_dir() or any(
            name.endswith(archive.name) for name in sc.listFiles
        ):
            return
        archive.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for source_file in package_dir.rglob("*.py"):
                zip_file.write(source_file, source_file.relative_to(package_dir.parent))
        sc.addPyFile(str(archive))
