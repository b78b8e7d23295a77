"""Distribute this library to the executors for operators that run Python inside tasks."""

import io
import uuid
import zipfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import flightlens
from flightlens.sources.folders import Folder
from flightlens.sources.scratch import create_scratch_folder


def distribute_library() -> None:
    """Make the library importable on the active session's executors, once per application."""
    _add_library_archive(SparkSession.active().sparkContext)


@cache
def _add_library_archive(sc: SparkContext) -> None:
    package_dir = Path(flightlens.__file__).parent
    # If the library was imported from a ZIP file, it was already submitted with the application.
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    archive_name = f"flightlens-{uuid.uuid4().hex}.zip"
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    spark = SparkSession.active()
    staging_folder = Folder(spark, create_scratch_folder(spark))
    staging_folder.write(archive_name, buffer.getvalue())
    sc.addPyFile(f"{staging_folder.path}/{archive_name}")
