"""Corpus preparation jobs over the tables of a folder, one function for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from widgetlens.llm import (alignment, decontamination, language, line_dedup, ngram_join, passages, runs, secrets, segmentation,
                            toxicity, urls, vectors)

# Sections of sites that are wanted or unwanted whatever their addresses say.
SITE_RULES = [
    urls.Rule("allow", "org", "/"),
    urls.Rule("block", "example.org", "/es/"),
    urls.Rule("block", "example.org", "/en/1"),
    urls.Rule("allow", "com", "/fr/"),
    urls.Rule("block", "com", "/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of each known form, a digest of their spans, and all spans.

    Spans are written kind:start:end, in order of start, separated by commas.
    """
    found = secrets.find_secrets(table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(written(known), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one fold in five is held out from training to measure it."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labelled = docs.join(table(spark, folder, "labels").select("doc_id", "toxic"), "doc_id").where(_fold(5) != 0)
    found = toxicity.score(docs, toxicity.learn(labelled))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; one fold in four is held out from training to measure it."""
    docs = table(spark, folder, "documents")
    model = language.learn(docs.where(_fold(4) != 2).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items each document contains, and how many of its words lie in them."""
    found = decontamination.benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "near_items")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return ngram_join.similar_documents(table(spark, folder, "documents"), n=4, percent=85)


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that 15 or more sites share."""
    return line_dedup.remove_boilerplate(table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of one label with a cosine of 0.98 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"), min_cosine=0.98)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 or more words that documents share with earlier ones."""
    return passages.shared_passages(table(spark, folder, "documents"))


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Two different random segmentations of every document into SentencePiece pieces."""
    return segmentation.sample_segmentations(table(spark, folder, "documents"), segmentation.load_pieces(), k=2)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by the site rules and by the terms in its address."""
    return urls.judge_urls(table(spark, folder, "pages"), SITE_RULES)


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each text: their number, the one with most periods, and digests.

    The digests tell whether two versions of a corpus have the same runs, and the same texts
    once repeats are taken out. Of runs with equally many periods the first counts, then the
    one with the shortest period. A text without runs has nulls for it.
    """
    def before(a: Column, b: Column) -> Column:
        left, right = a["length"] * b["period"], b["length"] * a["period"]
        return (F.when(left != right, F.when(left > right, -1).otherwise(1))
                .when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1))
                .otherwise(F.signum(a["period"] - b["period"]).cast("int")))

    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = runs.repeated_words(docs).withColumn("top", F.get(F.array_sort("runs", before), F.lit(0)))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in every document, and how usual their links are."""
    return alignment.link_strengths(table(spark, folder, "documents"), alignment.load_files())
