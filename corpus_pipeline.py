"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before it kept, written as Parquet in between, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoal.llm import jobs
from shoal.llm.staging import Staging

STAGES = [
    ("toxicity", jobs.drop_toxic),
    ("exact duplicates", jobs.drop_exact_duplicates),
    ("near duplicates", jobs.drop_near_duplicates),
    ("repeated passages", jobs.cut_repeated_passages),
    ("packing", jobs.pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed pieces."""
    staging = Staging(spark, "corpus")
    docs = jobs.read(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
