"""From raw documents to packed training sequences.

Each stage takes the rows that the stage before has kept, with the columns of the
``documents`` table, and returns what it keeps of them; the last returns the pieces of
the packed sequences. Between stages the rows are written to the session's shared
folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideflow.llm.decontamination import contamination
from tideflow.llm.packing import pack_documents
from tideflow.llm.quality_model import fit_quality_model, score_quality
from tideflow.llm.repeated_spans import remove_repeated_spans
from tideflow.llm.similar_sets import drop_near_duplicates
from tideflow.llm.tables import stored
from tideflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the ``labels`` table, gives at least 0.3."""
    model = fit_quality_model(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, model).where("score >= 0.3").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a shingle similarity of 0.8 or more."""
    return drop_near_duplicates(docs, size=5, percent=80)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur elsewhere too."""
    return remove_repeated_spans(docs, window=35).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stand in benchmark passages."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.where("n_hit = 0 or 20 * n_hit < n_words").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces and their places in training sequences of 1024 tokens."""
    return pack_documents(docs, length=1024)


STAGES = [
    ("quality_classifier", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
