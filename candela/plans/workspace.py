"""Where jobs keep their lake layers, models and stream checkpoints.

The lake root comes from the session: ``spark.candela.lake.root`` if set,
else the cluster's shared checkpoint directory (``spark.checkpoint.dir`` or
the SparkContext's checkpoint directory). Each input folder gets its own
sub-folder so lakes built from different inputs never mix.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.candela.lake.root"
# Layout version of the lake folders; a new layout starts from a fresh lake
# instead of resuming state written in an older one.
LAKE_LAYOUT = "3"

# End of market time in the landed data and the default "now" of the jobs.
DEFAULT_AS_OF = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # One machine: a folder of its own serves the whole session.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="candela-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir to a shared folder for the lake"
        )
    return root.removeprefix("file:") if root.startswith("file:/") else root


@dataclass(frozen=True)
class Lake:
    """Paths of one lake."""

    root: str

    @property
    def raw(self) -> str:
        return os.path.join(self.root, "raw")

    @property
    def processed(self) -> str:
        return os.path.join(self.root, "processed")

    @property
    def features(self) -> str:
        return os.path.join(self.root, "features")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    @property
    def reports(self) -> str:
        return os.path.join(self.root, "reports")

    @property
    def models(self) -> str:
        return os.path.join(self.root, "models")

    @property
    def streams(self) -> str:
        return os.path.join(self.root, "streams")

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)


def qualified(path: str) -> str:
    """Local paths made absolute; URIs (``scheme://...``) pass unchanged."""
    return path if "://" in path else os.path.abspath(path)


def lake_for(spark: SparkSession, tables_dir: str) -> Lake:
    """The lake workspace of one input folder."""
    absdir = qualified(tables_dir)
    tag = hashlib.sha1(absdir.encode()).hexdigest()[:10]
    name = f"{os.path.basename(absdir.rstrip('/')) or 'tables'}-{tag}"
    return Lake(os.path.join(shared_root(spark), f"candela-lake-{LAKE_LAYOUT}", name))


def fresh_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
