"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. The language and toxicity classifiers are trained on
the labelled documents in the data directory, and score only the rows passed to their stage.
"""

from pyspark.sql import DataFrame, SparkSession

from payrank.llm import mixing, packing
from payrank.llm.jaccard_join import JaccardJoin
from payrank.llm.language import fit_language_model
from payrank.llm.queries import toxicity_model
from payrank.llm.tables import load
from payrank.llm.tokenization import Encoder
from payrank.session import new_scratch_path
from payrank.sources.outputs import Output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be identified with enough confidence."""
    return fit_language_model(load(spark, sf_dir, "documents")).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted toxicity probability is above 0.5."""
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return JaccardJoin(width=5, percent=80).deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that word counts per source follow the cyclic weights 1, 2, 3."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.apply_mix(
        docs, mixing.plan_mix(sizes, mixing.assign_cyclic_weights(sizes))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and split every document copy, then pack the pieces and their token ids into 4096-token sequences."""
    return packing.SequencePacker().pack(packing.tokenize_and_split(docs, Encoder()))


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result as Parquet to the shared scratch directory."""
    output = Output(spark, new_scratch_path(spark))
    docs = load(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = (output / name).write(stage(spark, docs, sf_dir))
    return docs
