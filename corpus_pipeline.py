"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory. All but the last
return rows of ``docs`` unmodified, including any extra columns. Empty input produces empty output. See the
operators' docstrings for how nulls, ties and duplicate rows are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from axlewatch.llm.corpus import read_table
from axlewatch.llm.mixing import mix_sources
from axlewatch.llm.near_duplicates import drop_near_duplicates
from axlewatch.llm.packing import build_packing_manifest
from axlewatch.llm.quality import drop_low_quality
from axlewatch.llm.toxicity import fit_on_corpus
from axlewatch.storage.scratch import create_scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, too repetitive or an outlier for its language and source."""
    return drop_low_quality(docs)


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. The model is fit on the original corpus, so predictions do not depend on earlier stages."""
    return fit_on_corpus(spark, sf_dir).drop_toxic(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (at least 80% similarity on 5-word shingles), keeping the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights that cycle through 3, 1, 2. Documents repeat up to twice and keep their IDs."""
    return mix_sources(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicate rows, a position in a 4096-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_harmless),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each stage's output as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark, "corpus")
    scratch_dir.remove_at_exit()
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(str(scratch_dir / name))
        docs = spark.read.parquet(str(scratch_dir / name))
    return docs
