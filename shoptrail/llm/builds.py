"""Checkpoint named results in a directory so that an interrupted job can resume."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.sources.folders import make_folder, path_exists

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _fingerprint_input_files(scan_df: DataFrame) -> str:
    """Return a fingerprint that changes when a non-empty input file is added, removed or rewritten."""
    metadata = scan_df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    ).alias("file")
    file_count, digest = (
        scan_df.select(file_hash)
        .distinct()
        .agg(F.count("*"), F.bit_xor("file"))
        .first()
    )
    return f"{file_count}-{(digest or 0) % 2**64:016x}"


class ResumableBuild:
    """Stores results derived from one input table as Parquet in ``folder``. ``paths`` maps result names to locations.

    Nothing is overwritten or deleted: an incomplete write is left in place and the retry uses a new subdirectory.
    Reusing ``folder`` after the input files change raises ``ValueError``, so stale and new results are never mixed.
    """

    def __init__(self, folder: str, input_df: DataFrame) -> None:
        self.paths: dict[str, str] = {}
        self._spark = input_df.sparkSession
        self._folder = folder.rstrip("/")
        fingerprint_dir = f"{self._folder}/_input"
        fingerprint_path = f"{fingerprint_dir}/{_fingerprint_input_files(input_df)}"
        if path_exists(self._spark, fingerprint_dir) and not path_exists(
            self._spark, fingerprint_path
        ):
            raise ValueError(
                f"{folder} was built from other files; choose a new folder"
            )
        make_folder(self._spark, fingerprint_path)

    def result(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the result stored under ``name``, computing it only if no earlier attempt succeeded."""
        for attempt in count(1):
            path = f"{self._folder}/{name}/attempt-{attempt}"
            if path_exists(self._spark, f"{path}/_SUCCESS"):
                break
            if not path_exists(self._spark, path):
                compute().write.options(**_SUCCESS_MARKER_OPTIONS).parquet(path)
                break
        self.paths[name] = path
        return self._spark.read.parquet(path)
