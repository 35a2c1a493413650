"""Queries that run each corpus operator with default settings on the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, explode, expr, lit, sequence

from payrank.llm import html_text, mixing, packing, search, token_files
from payrank.llm.jaccard_join import JaccardJoin
from payrank.llm.language import fit_language_model
from payrank.llm.tables import load
from payrank.llm.tokenization import Encoder
from payrank.llm.toxicity import MAX_PROBABILITY, ToxicityModel, ToxicityTrainer
from payrank.session import new_scratch_path


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    sizes = mixing.compute_document_sizes(load(spark, data_dir, "documents"))
    plan = mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    exploded = plan.withColumn("repeat", explode(sequence(lit(1), "repeats")))
    return exploded.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def nearest_by_inner_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every twentieth embedding by quantized inner product, excluding itself."""
    vectors = search.quantize(load(spark, data_dir, "embeddings"))
    return search.top_inner_products(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_text.extract_pages(load(spark, data_dir, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model with four grades, from clean to severe, on the labelled documents."""
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels")
    return ToxicityTrainer().fit(docs, labels, "toxic", toxic_grades=3)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and grade, and whether it is more likely toxic than not."""
    scored = toxicity_model(spark, data_dir).score(load(spark, data_dir, "documents"))
    return scored.select(
        "doc_id",
        (col("p_toxic") > MAX_PROBABILITY).alias("toxic"),
        "p_toxic",
        "severity",
        "grade",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. About 20% are marked `held_out` and excluded from training."""
    docs = load(spark, data_dir, "documents").withColumn(
        "held_out", expr("crc32(string(doc_id)) % 5 = 0")
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's placement and token id checksum."""
    pieces = packing.tokenize_and_split(load(spark, data_dir, "documents"), Encoder())
    return packing.SequencePacker().pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's location and checksum."""
    output_dir = new_scratch_path(spark)
    token_files.write_tokens(load(spark, data_dir, "documents"), output_dir, Encoder())
    return (
        token_files.read_tokens(spark, output_dir)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.9 on 3-word shingles."""
    return JaccardJoin(width=3, percent=90).components(
        load(spark, data_dir, "documents")
    )
