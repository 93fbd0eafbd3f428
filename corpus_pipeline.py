"""From raw documents to token ids for training, in stages.

Each stage takes the session, the documents its predecessor kept and the folder of stored
tables, and returns the documents it keeps. Stage results are written and read back, so a
lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quillstat.llm import encoding, jaccard, mixing, passages, quality
from quillstat.llm.stored import table
from quillstat.session import checkpoint_root

STAGES = [
    ("quality rules", quality.keep_good),
    ("near duplicates", jaccard.keep_one_each),
    ("repeated passages", passages.cut_repeats),
    ("source mix", mixing.mix_documents),
    ("token ids", encoding.encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    place = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{k}")
        docs = spark.read.parquet(f"{place}/{k}")
    return docs
