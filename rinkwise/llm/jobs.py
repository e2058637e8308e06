"""Corpus jobs over a data folder: each reads whole tables and returns one DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rinkwise.llm.language_codes import fit_language_codes
from rinkwise.llm.language_model import fit_ngrams
from rinkwise.llm.licenses import license_notices
from rinkwise.llm.line_quality import fit_line_quality
from rinkwise.llm.mixing import mix_documents
from rinkwise.llm.near_duplicates import near_duplicates
from rinkwise.llm.neighbours import nearest_vectors
from rinkwise.llm.ordering import word_count
from rinkwise.llm.packing import pack_documents
from rinkwise.llm.periodic_runs import periodic_runs
from rinkwise.llm.rule_votes import add_quality, text_statistics
from rinkwise.llm.storage import saved
from rinkwise.llm.token_alignment import add_link_support, align_tokenizers, read_file
from rinkwise.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(parts: int) -> Column:
    """Each document's fold: the CRC-32 of its id's digits modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near copies, by sets of four-word shingles."""
    return near_duplicates(_read(spark, root, "documents"), width=4)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of the fit."""
    docs = _read(spark, root, "documents")
    held_out = fold(4) == 2
    model = fit_language_codes(docs, docs.where(~held_out).select("doc_id", F.col("lang").alias("label")))
    return docs.select("doc_id", held_out.alias("held_out"), model.identify("text").alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; fold 2 of 4 is held out of the fit."""
    docs, labels = _read(spark, root, "documents"), _read(spark, root, "labels")
    held_out = fold(4) == 2
    model = fit_line_quality(docs, labels.where(~held_out).select("doc_id", F.col("quality").alias("label")))
    return docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


#: Share of each language in a mix; families of sources and sources weigh alike.
LANGUAGE_WEIGHTS = {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 1.0}


def mix_corpus(docs: DataFrame, share: float = 0.8, epochs: int = 3) -> DataFrame:
    """Draw documents to target weights: source family, then language, then source.

    A family is all sources whose number begins with the same digit.
    """
    family = F.regexp_extract("source", r"(\d)\d*$", 1)
    families = [str(digit) for digit in range(10)] + [""]
    weights = {(f, lang): weight for f in families for lang, weight in LANGUAGE_WEIGHTS.items()}
    return mix_documents(docs, [family, F.col("lang"), F.col("source")], word_count("text"), weights, share, epochs)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn to the target weights, by id, with epoch, source and language."""
    return mix_corpus(_read(spark, root, "documents")).select("doc_id", "epoch", "source", "lang")


def document_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in length buckets and token-budget batches."""
    return pack_documents(_read(spark, root, "documents"), word_count("text"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every known license notice in the documents, with its place and coverage."""
    return license_notices(_read(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under single words and under the n-gram model; fold 1 of 5 is held out."""
    docs = _read(spark, root, "documents")
    held_out = F.coalesce(fold(5) == 1, F.lit(True))
    return fit_ngrams(docs.where(~held_out)).score(docs).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    table = _read(spark, root, "embeddings")
    queries = table.where(F.col("vec_id") % 20 == 0).select(F.col("vec_id").alias("query_id"))
    return nearest_vectors(table, queries)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its periodic runs: their number, the one with most periods, and digests of all runs and the rest.

    Of runs with equally many periods the first counts. Without any run its columns are null.
    """
    most = F.reduce(
        "runs",
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return (
        periodic_runs(docs)
        .withColumn("most", most)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "most.*",
            F.expr("1000 * most.length div most.period").alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )


def token_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary correspond in every document.

    ``folder`` holds both tokenizers and is the one that TOKENIZER_DIR names by default.
    The groups of corresponding tokens come as a digest.
    """
    files = read_file(folder, "byte_bpe_50k.json"), read_file(folder, "piece_bpe_32k.model")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokenizers(_read(spark, root, "documents"), *files).withColumn("groups_sha256", digest)
    return add_link_support(aligned.drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to keep by the votes of quality rules, with the counts that the rules judge.

    Documents of fewer than 50 words, or of which over half the words are in repeated phrases, always go.
    """
    rated = add_quality(saved(text_statistics(_read(spark, root, "documents")), "text-statistics"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return rated.select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"),
        "quality",
    )
