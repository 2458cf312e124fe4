"""Licence statements in text, by family, in DataFrame and Spark ML functions.

A logistic regression over the words and word pairs of a paragraph tells licence
families and ordinary text apart. It is fitted on known statements, with words
left out at random, against everyday sentences and paragraphs of the corpus. A
prediction stands if it is as sure as those for held-out statements and if the
paragraph holds enough of a known statement of that family; otherwise the
paragraph is a licence of unknown family.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hallmark.llm.common import read_table, stored
from hallmark.llm.license_texts import NO_LICENCE, STATEMENTS

NONE, UNKNOWN = "none", "unknown"
#: Paragraphs of the corpus that stand for ordinary text when the model is fitted, at most (about).
ORDINARY = 3000
#: Copies of each statement, each with other words left out.
VARIANTS = 24


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _runs(of: Column, size: int) -> Column:
    """All runs of ``size`` neighbouring words, joined by spaces."""
    rest = [F.slice(of, k + 1, F.greatest(F.size(of) - size + 1, F.lit(0))) for k in range(size)]
    return F.transform(F.arrays_zip(*(r.alias(f"w{k}") for k, r in enumerate(rest))),
                       lambda x: F.concat_ws(" ", *(x[f"w{k}"] for k in range(size))))


def paragraphs_of(text: Column) -> Column:
    """The paragraphs of a text: its lines, but lines of 45 to 100 characters are joined with a next one of up to 100, as wrapped text."""
    return F.split(F.regexp_replace(text, r"(?m)^([^\r\n]{45,100})\r?\n(?=[^\r\n]{0,99}\S[ \t]*(?:\r?\n|\z))", "$1 "), "\n")


def _shares(statements: Column) -> Column:
    """For each statement, given by its word pairs, the share of them that the column ``pairs`` holds."""
    return F.transform(statements, lambda s: F.size(F.array_intersect(s, "pairs")) / F.size(F.array_distinct(s)))


def _pairs_of(family: str) -> Column:
    """The word pairs of each known statement of a family."""
    return F.array(*(F.array(*(F.lit(" ".join(p)) for p in zip(s.split(), s.split()[1:]))) for s in STATEMENTS[family]))


def fit(paragraphs: DataFrame) -> tuple[PipelineModel, float]:
    """The fitted model, and the probability that 95 percent of held-out statements reach for their family."""
    spark = paragraphs.sparkSession
    known = [(family, s) for family, all_ in STATEMENTS.items() for s in all_] + [(NONE, s) for s in NO_LICENCE]
    rows = (spark.createDataFrame(known, "family string, text string").withColumn("variant", F.explode(F.sequence(F.lit(1), F.lit(VARIANTS))))
            .withColumn("words", F.filter(F.split("text", " "), lambda w, k: F.pmod(F.xxhash64(w, k, "text", "variant"), F.lit(10)) > F.when(
                F.col("variant") == 1, -1).otherwise(0))))
    legal = r"(?i)licen[cs]|copyright|rights reserved|public domain|creative commons"
    plain = paragraphs.where(~F.col("text").rlike(legal))
    share = min(1.0, ORDINARY / max(plain.count(), 1))
    plain = plain.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).select(
        F.lit(NONE).alias("family"), "text", F.lit(0).alias("variant"), words(F.col("text")).alias("words"))
    rows = rows.union(plain).withColumn("pairs", _runs(F.col("words"), 2))
    # Licence texts without any of the words above are no ordinary text either.
    licence = F.greatest(*(F.array_max(_shares(_pairs_of(family))) for family in STATEMENTS)) >= 0.6
    rows = stored(rows.where((F.col("variant") > 0) | ~licence), "licence-training")
    held = (F.col("variant") % 4 == 2)
    terms = rows.where(F.col("family") != NONE)
    one = CountVectorizer(inputCol="words", outputCol="a", binary=True, vocabSize=2000).fit(terms)
    two = CountVectorizer(inputCol="pairs", outputCol="b", binary=True, vocabSize=4000).fit(terms)
    names = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(rows)
    steps = Pipeline(stages=[one, two, VectorAssembler(inputCols=["a", "b"], outputCol="features")]).fit(rows)
    model = LogisticRegression(maxIter=60, regParam=0.002, elasticNetParam=0.5).fit(steps.transform(names.transform(rows.where(~held))))
    model = PipelineModel([*steps.stages, model, IndexToString(inputCol="prediction", outputCol="family", labels=names.labels)])
    sure = model.transform(rows.where(held & (F.col("family") != NONE)).drop("family")).select(
        F.array_max(vector_to_array("probability")).alias("p")).approxQuantile("p", [0.05], 0.001)
    return model, min(sure[0], 0.9)


def licences(docs: DataFrame, alike: float = 0.6) -> DataFrame:
    """Licence paragraphs: (doc_id, paragraph, family, probability, similarity), paragraphs counted from 0.

    A paragraph is a line, or several that ``paragraphs_of`` joins. ``similarity`` is the largest share of a known statement's
    word pairs that it holds; below ``alike``, or where the model is less sure than
    it is of known statements, the family is ``unknown``. NULL and empty texts have
    no paragraphs; repeated rows each give their rows.
    """
    lines = docs.select("doc_id", F.posexplode(paragraphs_of(F.col("text"))).alias("paragraph", "text")).where("text rlike '[A-Za-z]'")
    model, sure = fit(lines.select("text"))
    labels = model.stages[-1].getLabels()
    found = lines.withColumn("words", words(F.col("text"))).drop("text").withColumn("pairs", _runs(F.col("words"), 2))
    found = model.transform(found).where(F.col("family") != NONE).select(
        "doc_id", "paragraph", "family", "pairs", F.array_max(vector_to_array("probability")).alias("probability"))
    known = F.create_map(*(x for family in labels if family != NONE for x in (F.lit(family), _pairs_of(family))))
    found = found.withColumn("similarity", F.array_max(_shares(known[F.col("family")])))
    return found.select("doc_id", "paragraph", F.when((F.col("similarity") >= alike) & (F.col("probability") >= sure), F.col("family"))
                        .otherwise(UNKNOWN).alias("family"), "probability", "similarity")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Every licence statement in the documents."""
    return licences(read_table(spark, root, "documents"))
