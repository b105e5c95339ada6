"""A corpus pipeline: from the raw documents to packed training sequences.

Each stage is a function of (spark, documents, data folder).  All but the last
return documents with the columns they got; every stage sees what the one
before it kept.
"""

from __future__ import annotations

from ledgerlens.llm import decontamination, ngram_join, packing, quality, secrets
from ledgerlens.session import checkpoint


def keep_good_quality(spark, docs, data_dir):
    """Drop documents that the quality rules or the learned verdict reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return quality.keep_good(docs, quality.train_quality(docs, labels))


def keep_one_of_similar(spark, docs, data_dir):
    """Keep one document of each group that shares most of its five-word runs."""
    return ngram_join.drop_similar(docs)


def drop_benchmark_leaks(spark, docs, data_dir):
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def redact_secrets(spark, docs, data_dir):
    """Replace credentials inside the texts by a placeholder."""
    return secrets.redact_secrets(docs)


def pack_sequences(spark, docs, data_dir):
    """Tokenize the documents and place them in full-length sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark, data_dir):
    """Apply all stages to the documents table; each result is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = checkpoint(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
