"""Quality of documents from their words and from the sites they come from.

A classifier trained on labelled documents gives each text a probability of being
good.  Good sites hold more good documents, so that evidence is combined with what is
known about the document's host and path.  How far a site's own average is trusted is
estimated from the corpus: a site with few documents is drawn towards its host, and a
host towards the whole corpus.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffwise.llm.tables import staged
from staffwise.sources.feeds import read_table

# Labelled documents the classifier is trained on, at most; chosen by a hash of doc_id.
TRAINING_ROWS = 20_000
FEATURES = 1 << 15
# Documents that are less likely good than this are rejected.
MIN_GOOD = 0.5
# Keeps a single document's evidence finite.
EDGE = 1e-4


def _words(text: str = "text") -> F.Column:
    """Lower-case words, with runs of other signs as words of their own."""
    spaced = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))),
                              r"([^\p{L}\p{N}\s]+)", " $1 ")
    return F.split(F.trim(spaced), r"\s+")


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A classifier of good texts: labelled of quality and not labelled toxic.

    ``labels`` has doc_id, quality and toxic (0 or 1); rows without a quality are left
    out, and a null ``toxic`` counts as 0.  At most ``rows`` labels are used, those with
    the smallest hash of doc_id.  Returns None when no labelled document is left.
    """
    good = ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).cast("double")
    chosen = (labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
              .groupBy("doc_id").agg(F.min(good).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    terms = HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features")
    known = staged(terms.transform(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("label", _words().alias("words"))).select("label", "features"), "labelled")
    if known.isEmpty():
        return None
    fitted = LogisticRegression(maxIter=40, regParam=0.002, elasticNetParam=0.9,
                                standardization=False).fit(known)
    return PipelineModel([terms, fitted])


def _logit(p: F.Column) -> F.Column:
    return F.log(p / (1 - p))


def _trust(groups: DataFrame, rate: str, towards: F.Column, chance: float) -> float:
    """How many documents the wider average is worth against a group's own.

    From the spread of group averages around ``towards`` beyond what chance explains,
    weighted by documents; a beta prior with that spread counts as so many documents.
    ``chance`` is the variance of documents inside groups, all groups taken together: a
    group of one document has none of its own to tell chance from a difference.
    """
    spread = F.sum(F.col("n") * F.pow(F.col(rate) - towards, 2) - chance) / F.sum("n")
    level = F.sum(F.col("n") * towards) / F.sum("n")
    beyond, mean = groups.agg(spread, level).first()
    if not beyond or beyond <= 0:
        return 1e6
    return min(1e6, max(1.0, mean * (1 - mean) / beyond - 1))


def _others(n: str, own: str, trust: float, wider: F.Column) -> F.Column:
    """A group's rate without the document at hand, drawn towards the wider one."""
    return (F.col(n) * F.col(own) - F.col("p") + trust * wider) / (F.col(n) - 1 + trust)


def with_site_scores(scored: DataFrame) -> tuple[DataFrame, float]:
    """``scored`` (host, path, p) with the ``site_score`` of each row, and the average ``p``."""
    overall, every = scored.agg(F.avg("p"), F.var_samp("p")).first()
    overall = overall or 0.5
    paths = scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.avg("p").alias("own"), F.var_pop("p").alias("variance"))
    # Without sites of several documents all differences may be chance.
    within = F.sum(F.col("n") * F.col("variance")) / F.nullif(F.sum(F.col("n") - 1), F.lit(0))
    chance = paths.agg(within).first()[0]
    chance = (every or 0.0) if chance is None else chance
    hosts = paths.groupBy(F.col("host").alias("_host")).agg(
        F.sum("n").alias("host_n"), (F.sum(F.col("n") * F.col("own")) / F.sum("n")).alias("host_own"))
    of_host = _trust(hosts.withColumnRenamed("host_n", "n"), "host_own", F.lit(overall), chance)
    paths = paths.join(hosts, F.expr("host <=> _host"))
    rate = (F.col("host_n") * F.col("host_own") + of_host * overall) / (F.col("host_n") + of_host)
    of_path = _trust(paths, "own", rate, chance)
    sites = paths.select("_host", F.col("path").alias("_path"), "n", "own", "host_n", "host_own")
    # The document's own words count as text already, so its site is judged by the others.
    site = _others("n", "own", of_path, _others("host_n", "host_own", of_host, F.lit(overall)))
    return scored.join(sites, F.expr("host <=> _host AND path <=> _path")).withColumn(
        "site_score", F.greatest(F.lit(EDGE), F.least(F.lit(1 - EDGE), site))), overall


def assess(docs: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang",
           min_good: float = MIN_GOOD) -> DataFrame:
    """(doc_id, text_score, site_score, good_score, kept) for each document.

    ``text_score`` is the classifier's probability for the text alone, ``site_score`` the
    estimated share of good ones among the other documents of its host and path, and ``good_score`` the
    posterior from both.  Documents with a ``good_score`` of at least ``min_good`` are kept.

    Null and empty texts are judged like a text without words.  A null host or path is a
    site of its own.  Repeated rows stay.  Without any labelled document no text says
    anything, and all are kept.  Other columns are ignored.
    """
    model = train(docs, labels)
    rows = docs.select("doc_id", F.col(host).alias("host"), F.col(path).alias("path"),
                       _words().alias("words"))
    if model is None:
        scored = rows.withColumn("p", F.lit(0.5))
    else:
        scored = model.transform(rows).withColumn("p", vector_to_array("probability")[1])
    scored = staged(scored.select("doc_id", "host", "path", F.greatest(
        F.lit(EDGE), F.least(F.lit(1 - EDGE), "p")).alias("p")), "scores")

    scored, overall = with_site_scores(scored)
    odds = _logit(F.col("p")) + _logit(F.col("site_score")) - _logit(F.lit(overall))
    return (scored.withColumn("good_score", 1 / (1 + F.exp(-odds)))
            .select("doc_id", F.col("p").alias("text_score"), "site_score", "good_score",
                    (F.col("good_score") >= min_good).alias("kept")))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that ``assess`` keeps; rows without a doc_id stay."""
    rejected = assess(docs, labels).filter("NOT kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; its source is the host and its language the path."""
    return assess(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
