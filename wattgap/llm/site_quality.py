"""Document quality from a text classifier and from the sites that documents come from."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattgap.llm.tables import stored

FEATURES = ("words", "word_chars", "symbols", "bars", "capitals", "digits", "repeats", "stops", "lines")
#: Labelled documents that the classifier learns from, at most.
SAMPLE = 20_000
#: Documents that a section's, and a host's, own evidence must outweigh.
SECTION_PRIOR, HOST_PRIOR = 20.0, 50.0
#: How much of a site's lead over the whole corpus counts for its documents.
SITE_WEIGHT = 0.5
LEAST_QUALITY = 0.5


def text_features(text: Column) -> list[Column]:
    """Shares and logarithms that describe a text, in the order of ``FEATURES``; all 0 for an empty one."""
    text = F.coalesce(text, F.lit(""))
    chars = F.greatest(F.length(text), F.lit(1))
    count = lambda wanted: F.length(F.regexp_replace(text, f"[^{wanted}]+", ""))
    words = F.split(text, r"[\x20\x09-\x0D]+")
    n_words = F.greatest(F.size(words), F.lit(1))
    features = [
        F.log1p(F.size(words)), F.length(text) / n_words, count("#*$%&!<>|~^=_") / chars, count("|") / n_words,
        count("A-Z") / chars, count("0-9") / chars, 1 - F.size(F.array_distinct(words)) / n_words,
        count(".?!") / n_words, F.size(F.split(text, "\n")) / n_words,
    ]
    return [F.coalesce(x.cast("double"), F.lit(0.0)).alias(name) for x, name in zip(features, FEATURES)]


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def score_documents(
    docs: DataFrame, labels: DataFrame, host: Column, section: Column, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "quality",
) -> DataFrame:
    """The quality of every document: (id, evidence, host_rate, section_rate, quality, kept).

    ``evidence`` is the probability of quality that a logistic regression gives
    the text; it learns from at most ``SAMPLE`` rows of ``labels``. The rates
    are posterior means of a section's and a host's documents: a section is
    drawn towards its host and a host towards the corpus, the more so the fewer
    documents they have. A document's own evidence is left out of both.
    ``quality`` adds to the evidence how far the section stands above or below
    the corpus, and ``kept`` tells if it is at least ``LEAST_QUALITY``.

    Null hosts and sections are groups of their own. Null and empty texts are
    scored like any other. Without labels of both classes all evidence is 0.5.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), host.cast("string").alias("host"), section.cast("string").alias("section"),
        *text_features(F.col(text_col)),
    )
    described = stored(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows).drop(*FEATURES), "features")
    known = labels.select(F.col(id_col).alias("known"), F.col(label_col).cast("double").alias("label")).dropna().dropDuplicates(["known"])
    known = known.orderBy(F.xxhash64("known"), "known").limit(SAMPLE)
    sample = described.join(F.broadcast(known), F.col("id") == F.col("known")).select("features", "label")
    if sample.select("label").distinct().count() < 2:
        judged = described.withColumn("evidence", F.lit(0.5))
    else:
        model = LogisticRegression(regParam=1e-3, maxIter=50).fit(sample)
        judged = model.transform(described).withColumn("evidence", vector_to_array("probability")[1])
    judged = judged.select("id", "host", "section", F.least(F.greatest("evidence", F.lit(1e-4)), F.lit(1 - 1e-4)).alias("evidence"))

    # Partial sums are combined before the shuffle, so a host with very many documents costs no more.
    sections = stored(judged.groupBy("host", "section").agg(F.sum("evidence").alias("s_sum"), F.count("*").alias("s_n")), "sections")
    hosts = sections.groupBy(F.col("host").alias("h")).agg(F.sum("s_sum").alias("h_sum"), F.sum("s_n").alias("h_n"))
    whole = hosts.agg(F.sum("h_sum"), F.sum("h_n")).first()
    corpus = whole[0] / whole[1] if whole[1] else 0.5
    sites = sections.join(hosts, F.col("host").eqNullSafe(F.col("h"))).select(
        F.col("host").alias("h"), F.col("section").alias("s"), "s_sum", "s_n", "h_sum", "h_n"
    )
    joined = judged.join(sites, F.col("host").eqNullSafe(F.col("h")) & F.col("section").eqNullSafe(F.col("s")))
    host_rate = (F.col("h_sum") - F.col("evidence") + HOST_PRIOR * corpus) / (F.col("h_n") - 1 + HOST_PRIOR)
    section_rate = (F.col("s_sum") - F.col("evidence") + SECTION_PRIOR * F.col("host_rate")) / (F.col("s_n") - 1 + SECTION_PRIOR)
    rated = joined.withColumn("host_rate", host_rate).withColumn("section_rate", section_rate)
    lead = _logit(F.col("section_rate")) - _logit(F.lit(corpus))
    quality = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + SITE_WEIGHT * lead)))
    return rated.withColumn("quality", quality).select(
        F.col("id").alias(id_col), "evidence", "host_rate", "section_rate", "quality", (F.col("quality") >= LEAST_QUALITY).alias("kept")
    )
