"""Corpus jobs over a folder of tables: ``job(spark, folder)`` returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeboard.llm import decontamination, hard_negatives, line_dedup, masked_lm, mixing, near_dedup, periodic_runs, quality, sharding, substring_dedup, toxicity, url_rules, warc
from storeboard.llm.tables import documents
from storeboard.session import fresh_path

HELD_OUT_FOLDS = 5
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.judged(documents(spark, folder))


def masked_lm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a masked model of the corpus."""
    return masked_lm.scored(documents(spark, folder))


def near_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that repeat an earlier line of the corpus, up to one word."""
    return line_dedup.repeated_lines(documents(spark, folder))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they cover."""
    return decontamination.contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates of every document, and whether it stays."""
    return near_dedup.near_duplicates(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    left = substring_dedup.remove_repeats(documents(spark, folder))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of documents whose labels are never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_FOLDS == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    scored = toxicity.scored(documents(spark, folder).select("doc_id", "text"), labels)
    score = F.col("toxic_score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.col("toxic_evidence").alias("evidence"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with weighted sources takes of every document."""
    mix = mixing.mixed(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).cast("long").alias("taken"), "source", "copies")


def archive_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records, each payload once, and read again."""
    path = fresh_path(spark, "corpus/archive")
    warc.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard and a slot for every document, shards of nearly equal size."""
    text = F.coalesce("text", F.lit(""))
    placed = sharding.sharded(documents(spark, folder).select("doc_id", "text"))
    return placed.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), rules).drop("url")


def run_digests(docs: DataFrame) -> DataFrame:
    """How many periodic runs each document has, the one with most periods, and digests of all."""
    found = periodic_runs.periodic_runs(docs)
    # The runs are in order of start and period, so of equal ones the first stays.
    nothing = F.lit(None).cast(found.schema["runs"].dataType.elementType)
    best = F.reduce("runs", nothing, lambda best, x: F.when(
        best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"]), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat(x["start"], F.lit(","), x["length"], F.lit(","), x["period"], F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )


def mined_negatives(rows: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth row."""
    return hard_negatives.hard_negatives(rows, F.col("vec_id") % 100 == 0)
