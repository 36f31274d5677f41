"""Set up Python workers to run this library, regardless of how the application was launched."""

from __future__ import annotations

from functools import cache
from io import BytesIO
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

from pyspark.sql import SparkSession

import arrears
from arrears.sources.files import Folder
from arrears.sources.scratch import new_scratch_path

# Workers hold several off-heap copies of each batch, so use a lower limit than Spark's default 64 MB.
BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 1 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to workers, and cap the Arrow batch size unless it is already configured."""
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and ship them to executors via the shared scratch directory.

    Skipped if the library was imported from an archive, since ``--py-files`` already shipped it.
    """
    package_dir = Path(arrears.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = Folder(spark, new_scratch_path(spark))
    archive_name = f"arrears-{uuid4().hex}.zip"
    folder.create(archive_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.uri}/{archive_name}")
