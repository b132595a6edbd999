"""Run corpus pipeline stages with checkpointing, so a new application can resume after a failure."""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm.corpus import read_table
from kerbside.sources.folders import Folder

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
) -> DataFrame:
    """Apply the named stages to the ``documents`` table in ``input_dir`` and return the final stage's output.

    Each stage attempt writes Parquet to a new folder under ``output_dir``, then commits a ``<name>.json`` manifest
    recording its ``folder`` and ``rows``. Stages with a manifest are skipped, and output from failed attempts is
    never read. Raises ``ValueError`` if a manifest's lineage does not match the input or upstream stages.
    """
    root = Folder(spark, output_dir)
    docs = read_table(spark, input_dir, "documents")
    lineage = [input_dir.rstrip("/")]
    for name, stage in stages:
        if not root.find(manifest_file := f"{name}.json"):
            attempt_dir = f"{name}/{uuid.uuid4().hex}"
            stage(spark, docs, input_dir).write.parquet((root / attempt_dir).uri)
            n_rows = spark.read.parquet((root / attempt_dir).uri).count()
            root.publish_json(
                manifest_file,
                {"made_from": lineage, "folder": attempt_dir, "rows": n_rows},
            )
        manifest = root.read_json(manifest_file)
        if manifest["made_from"] != lineage:
            raise ValueError(
                f"{name} in {output_dir} was made from {manifest['made_from']}, not from {lineage}"
            )
        result_uri = (root / manifest["folder"]).uri
        log.info("%s: %d rows in %s", name, manifest["rows"], result_uri)
        docs = spark.read.parquet(result_uri)
        lineage = [*lineage, manifest["folder"]]
    return docs
