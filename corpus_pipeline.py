"""From raw documents to a training mix, in five stages.

Toxic documents go, one document of each group of near copies stays, documents
that hold benchmark items go, personal data is masked, and the sources are
mixed to their target weights.  Every stage takes ``(spark, docs, folder)`` and
returns a DataFrame; ``run`` writes each result to the shared folder and hands
it, read again, to the next stage.  Documents are told apart by id, source and
text, so different ones may share an id or have none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finplan.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from finplan.llm.columns import stored
from finplan.llm.queries import TOXIC_SCORE, table


def row_name() -> Column:
    """A number that documents share if their ids, sources and texts are equal."""
    return F.xxhash64("doc_id", F.col("source").isNull(), "source", "text")


def nth_of_equals(docs: DataFrame) -> Column:
    """The place of a document among those that share its ``_row_``, from 1."""
    return F.row_number().over(Window.partitionBy("_row_").orderBy(*docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the limit; the model learns from the folder's labels."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    scored = toxicity.toxicity(docs, model, keep=docs.columns)
    return scored.where(F.col("score") < TOXIC_SCORE).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id, one without an id only if none has any; of equal rows, one."""
    named = docs.withColumn("_row_", row_name())
    groups = near_duplicates.near_duplicates(named, key="_row_").select("_row_", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row_"))
    kept = (groups.distinct().join(named.select("_row_", "doc_id").distinct(), "_row_")
            .groupBy("component_id").agg(first.alias("first")).select("first._row_"))
    return named.join(kept, "_row_").withColumn("_nth_", nth_of_equals(docs)).where("_nth_ = 1").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark item."""
    found = decontamination.leaks(docs, table(spark, folder, "benchmark"))
    return found.where(F.size("leaks") == 0).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and the character count brought up to date."""
    masked = personal_data.masked(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes words of, with their size and the words taken, repeats counted."""
    named = docs.withColumn("_row_", row_name())
    taken = (mixing.mix(named, key="_row_").where("taken > 0").groupBy("_row_", "size")
             .agg(F.sort_array(F.collect_list("taken"), asc=False).alias("_taken_")))
    numbered = named.withColumn("_nth_", nth_of_equals(docs)).join(taken, "_row_")
    return numbered.where(F.col("_nth_") <= F.size("_taken_")).select(*docs.columns, "size", F.get("_taken_", F.col("_nth_") - 1).alias("taken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
