"""Named jobs over the text and vector tables, each a function of (spark, tables_root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cogspark.llm.byte_bpe import ByteBpe, read_ranks
from cogspark.llm.chat import maximal_conversations
from cogspark.llm.embedding_dedup import link_vectors
from cogspark.llm.fingerprints import compare_with_next
from cogspark.llm.language import LanguageModel
from cogspark.llm.line_dedup import without_repeated_lines
from cogspark.llm.minhash_dedup import near_duplicates
from cogspark.llm.mixing import mix_plan
from cogspark.llm.quality import QualityModel
from cogspark.llm.sampling import fold, labelled_texts
from cogspark.llm.top_products import top_products
from cogspark.llm.toxicity import ToxicityModel

RANKS_FILE = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): digests of every text's token ids and of their decoded bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    coder = ByteBpe(docs.sparkSession, read_ranks(os.path.join(folder, RANKS_FILE)))
    coded = docs.select("doc_id", coder.encode_and_decode(F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return tokenized(_read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, by a model of two thirds of the labels (4,000 documents at the most)."""
    docs, held_out = _read(spark, root, "documents"), fold(F.col("doc_id"), 3) == 1
    known = labelled_texts(docs, _read(spark, root, "labels").where(~held_out), "quality", 4_000).toPandas()
    model = QualityModel.fit(known["text"].tolist(), known["label"].tolist())
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that earlier documents or lines hold, and where those are."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return without_repeated_lines(docs).select(
        "doc_id", F.coalesce(F.size("repeats"), F.lit(0)).alias("n_repeats"), "repeats", "text")


def linked_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Number of near duplicates and component of every embedding."""
    return link_vectors(_read(spark, root, "embeddings"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicates(_read(spark, root, "documents")).withColumn("kept", F.col("doc_id") == F.col("class_id"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, of an edited version of each, and how alike they are."""
    return compare_with_next(_read(spark, root, "documents"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, by a model of three quarters of the named languages (8,000 documents at the most)."""
    docs, held_out = _read(spark, root, "documents"), fold(F.col("doc_id"), 4) == 2
    model = LanguageModel.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return docs.select("doc_id", held_out.alias("held_out"), model.predict(docs).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model of four fifths of the labels (8,000 documents at the most)."""
    docs, held_out = _read(spark, root, "documents"), fold(F.col("doc_id"), 5) == 0
    known = labelled_texts(docs, _read(spark, root, "labels").where(~held_out), "toxic", 8_000).toPandas()
    model = ToxicityModel.fit(known["text"].tolist(), known["label"].tolist())
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(docs).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources at weights 1, 2, 3 takes from every document, in all and by output shard."""
    return mix_plan(_read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda taken, copy: taken + copy["words"]).alias("taken"),
        F.col("copies").alias("shards"))


def chat_texts(spark: SparkSession, root: str) -> DataFrame:
    """Logged conversations as chat texts, without snapshots of longer ones."""
    return maximal_conversations(_read(spark, root, "conversations"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = _read(spark, root, "embeddings")
    return top_products(vectors.where("vec_id % 100 = 0"), vectors)
