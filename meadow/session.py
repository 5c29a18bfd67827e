"""Session helpers: where jobs keep state and outputs.

Jobs that must survive executor loss or be restarted write their state and
results to a shared folder. The cluster names that folder in
``spark.checkpoint.dir``; this module only reads it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Falls back to the checkpoint folder already set on the SparkContext. When
    neither is set, a local-mode session (one machine) gets a fresh temporary
    folder; on a cluster the call fails instead, because a machine-local
    folder would not survive the loss of an executor.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="meadow-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for one run of a job under the shared folder.

    A fresh run id is drawn when none is given, so two runs never share
    outputs. Pass a fixed ``run_id`` to resume a stopped run.
    """
    return f"{shared_folder(spark)}/meadow/{job}/{run_id or uuid.uuid4().hex}"


# Version of the state layout kept in input folders (checkpoints, round tables,
# saved models). Raise it when a job's state changes shape, so new runs start
# fresh instead of resuming from state they cannot read.
STATE_VERSION = 4


def input_version(spark: SparkSession, path: str) -> str:
    """A fingerprint of the files under ``path``: their names, sizes and times of change."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")
    row = files.agg(F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return f"{row[0]}:{row[1]}"


def input_folder(spark: SparkSession, job: str, data_dir: str, version: str = "") -> str:
    """Folder of a job under the shared folder, fixed by the job's input folder.

    Runs over the same input share it, which is how a stopped job resumes and
    how one job finds what another saved for the same input. Jobs whose saved
    state holds only for the very same files pass their ``input_version``; streams,
    which go on when files arrive, do not.
    """
    key = hashlib.sha256(f"{data_dir}{version}".encode()).hexdigest()[:16]
    return job_folder(spark, job, f"input-{key}-v{STATE_VERSION}")
