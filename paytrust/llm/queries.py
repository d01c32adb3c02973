"""The text jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from paytrust.llm import conversation_tree, language, language_model, mixing, ngram_join, packing, periodic_runs, personal_data, quality_model, quality_rules, repeats, token_counts, near_vectors as vector_graph


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def bucket(divisor: int) -> F.Column:
    """A document's fold: the checksum of its id modulo `divisor`."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def quality_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The labels that models may learn from; every fifth document is held out."""
    return table(spark, sf_dir, "labels").where(bucket(5) != 0)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.pack(table(spark, sf_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return token_counts.count_tokens(table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document by a model learned from the labels."""
    documents = table(spark, sf_dir, "documents")
    scored = quality_model.score(documents, quality_model.train(documents, quality_training_labels(spark, sf_dir)))
    return scored.select("doc_id", (bucket(5) == 0).alias("held_out"), "score", (F.col("score") >= quality_model.THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements, failure bits and verdict of each document by the quality rules."""
    rows = quality_rules.verdicts(table(spark, sf_dir, "documents"))
    named = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*named, "failures")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document go into a mix of sources by weight."""
    return mixing.mix(table(spark, sf_dir, "documents")).drop("source")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return ngram_join.join(table(spark, sf_dir, "documents"))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    documents = table(spark, sf_dir, "documents")
    return personal_data.find(documents, personal_data.train(documents))


def text_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is by a model of the corpus; one in seven documents is held out of it."""
    scored = language_model.score(table(spark, sf_dir, "documents"), bucket(7) != 2)
    return scored.withColumn("held_out", bucket(7) == 2)


def without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of the rest."""
    rows = repeats.remove_repeats(table(spark, sf_dir, "documents"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and groups of near-identical embeddings."""
    rows = vector_graph.link(table(spark, sf_dir, "embeddings"))
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def conversation_prefixes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every beginning that conversations share, with the text that a cache of it would save."""
    return conversation_tree.end_digests(conversation_tree.build(table(spark, sf_dir, "conversations")))


def run_summary(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its most repetitive one, and digests of all runs and of the collapsed text."""
    rows = periodic_runs.collapse_runs(documents.select("doc_id", "text"))
    none = F.lit(None).cast("struct<start:long,length:long,period:long>")
    best = F.aggregate("runs", none, lambda best, r: F.when(best.isNull() | (r.length * best.period > best.length * r.period), r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    rows = rows.withColumn("best", best)
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def repeated_stretches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each document says the same again and again."""
    return run_summary(table(spark, sf_dir, "documents"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document; one in three documents is held out of the model."""
    documents = table(spark, sf_dir, "documents")
    found = language.identify(documents, language.train(documents.where(bucket(3) != 1)))
    return found.select("doc_id", (bucket(3) == 1).alias("held_out"), "lang_pred", "score")
