"""From raw documents to sampled encodings: a training corpus in five stages.

Each stage gets what the one before kept and returns the columns of documents, but for the
last, which returns piece ids. Between stages the documents are written as Parquet, so a
lost executor costs at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.llm import decontamination, line_dedup, ngram_join, segmentation, toxicity
from widgetlens.llm.queries import table
from widgetlens.session import work_dir
from widgetlens.sources.sinks import run_folder

ROW = "whole row"


def whole(docs: DataFrame) -> DataFrame:
    """Documents with all their columns in one, so that no column can clash with a stage's own."""
    return docs.select("doc_id", "text", *{"source"} & set(docs.columns), F.struct("*").alias(ROW))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents with toxic words, as learned from the labelled ones.

    Null and empty texts are not toxic. Repeated rows are judged alike. Without labels of both kinds nothing goes.
    """
    labelled = docs.select("doc_id", "text").join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id")
    return toxicity.score(whole(docs), toxicity.learn(labelled), carry=(ROW,)).where("score < 0.5").select(f"{ROW}.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take lines that many sites share out of the texts; no document goes.

    Null texts stay null, and a text of such lines only becomes empty. Repeated rows lose the same lines.
    """
    cleaned = line_dedup.remove_boilerplate(whole(docs), carry=(ROW,))
    changed = {"text": F.col("text"), "n_chars": F.length("text")}
    return cleaned.select(*[changed.get(f.name, F.col(ROW)[f.name]).cast(f.dataType).alias(f.name) for f in docs.schema])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80 percent of its five-word shingles.

    Of rows with one id and one text, one stays. Null and empty texts have no shingles and stay, as do rows without an id.
    """
    found = ngram_join.similar_documents(docs.select("doc_id", "text"), n=5, percent=80)
    docs = docs.join(found.where("component_id != doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id")
    again = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain ten words in a row of a benchmark item.

    Null and empty texts contain none and stay, as do rows without an id. Repeated rows go or stay together.
    """
    found = decontamination.benchmark_matches(docs.select("doc_id", "text"), table(spark, folder, "benchmark"))
    return docs.join(found.where("n_hit > 0").select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut each text into pieces in two random ways: doc_id and samples, one row for each document.

    Null texts have null samples. Repeated rows are cut alike.
    """
    return segmentation.sample_segmentations(docs, segmentation.load_pieces(), k=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each run writes into a new folder of its own."""
    parent = run_folder(work_dir(spark, "corpus"))
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{parent}/stage-{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
