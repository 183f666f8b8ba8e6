"""Document quality by hierarchical empirical Bayes over sites and their sections.

A classifier on the text's form gives each document its own evidence.  Grouped sums of
that evidence give every host, and every path below it, a posterior share of good
documents: a path shrinks toward its host and a host toward the whole collection, the
more so the fewer documents it has.  How strongly groups shrink is itself estimated
from how much they differ.  A document's score joins its evidence with its path's posterior.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlens.session import fresh_path

MAX_TRAINING_ROWS = 20_000
CERTAIN = 1e-4  # scores stay this far from 0 and 1


def text_features(text: Column) -> dict[str, Column]:
    """Shares of kinds of characters and words, with defined values for null and empty texts."""
    text = F.coalesce(text, F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    n_words = F.size(words)
    share = lambda kept: (size - F.length(F.translate(text, kept, ""))) / size
    return {
        "symbols": share("#$%&*@^~<>{}[]\\=+"), "marks": share("!?"), "bars": share("|_/"), "digits": share("0123456789"),
        "capitals": share("ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÀÇÑÓÍÁÚ"), "stops": share(".,"), "line_ends": share("\n"),
        "variety": F.size(F.array_distinct(words)) / n_words, "length": F.log1p(F.length(text).cast("double")),
        "word_length": F.length(text) / n_words,
    }


def chosen_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, chosen by a hash of ``doc_id``.

    Only rows below a cut-off of the hash, not many more than are wanted, are sorted.
    """
    n, steps = labels.count(), 1 << 30
    place = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
    if n > max_rows:
        share = (max_rows + 5 * max_rows**0.5) / n
        labels = labels.where(place < int(share * steps) + 1)
    return labels.orderBy(place, "doc_id").limit(max_rows)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS):
    """Logistic regression of ``quality`` (0 or 1) in ``labels`` on the features of the texts in ``docs``.

    Uses at most ``max_rows`` labels, so these are broadcast to the texts.  None if there is only one kind of label.
    """
    chosen = chosen_labels(labels.where("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label")), max_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", *[c.alias(n) for n, c in text_features(F.col("text")).items()])
    rows = VectorAssembler(inputCols=sample.columns[1:], outputCol="features").transform(sample).select("label", "features").cache()
    both = rows.select("label").distinct().count() == 2
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(rows) if both else None
    rows.unpersist()
    return model


def _logit(p: Column) -> Column:
    p = F.greatest(F.least(p, F.lit(1 - CERTAIN)), F.lit(CERTAIN))
    return F.log(p / (1 - p))


def _strength(groups: DataFrame, mean: str) -> float:
    """Documents' worth of weight for the parent's share, from the spread of the groups' shares (method of moments)."""
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * (F.col("good") / F.col("n") - F.col(mean)) ** 2).alias("spread"),
        F.sum(F.col(mean) * (1 - F.col(mean))).alias("noise"), F.sum(F.col("n") * F.col(mean) * (1 - F.col(mean))).alias("scale")).first()
    if not row.scale:
        return 1.0
    excess = max(row.spread - row.noise, 0.0) / row.scale  # share of variance between groups
    return min(max(1 / excess - 1, 1.0), 1e4) if excess else 1e4


def score_quality(docs: DataFrame, model, id_column: str = "doc_id", text_column: str = "text",
                  host_column: str = "source", path: Column | None = None) -> DataFrame:
    """Per row: ``doc_id``, ``evidence``, ``host_share``, ``path_share``, ``score`` (0 to 1) and ``keep`` (score from 0.5 on).

    ``path`` names the section of the host; without one, a host is one section.  Null hosts
    and paths are groups of their own.  Without a model all evidence is 0.5.
    """
    features = text_features(docs[text_column])
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[host_column].cast("string"), F.lit("")).alias("host"),
                       F.coalesce(path if path is not None else F.lit(""), F.lit("")).alias("path"), *[c.alias(n) for n, c in features.items()])
    if model:
        rows = model.transform(VectorAssembler(inputCols=list(features), outputCol="features").transform(rows))
        rows = rows.withColumn("evidence", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("evidence", F.lit(0.5))
    # Written once, as the sums and the scores read it several times.
    written = fresh_path(docs.sparkSession, "evidence")
    rows.select("doc_id", "host", "path", "evidence").write.parquet(written)
    rows = docs.sparkSession.read.parquet(written)

    paths = rows.groupBy("host", "path").agg(F.sum("evidence").alias("good"), F.count(F.lit(1)).alias("n"))
    hosts = paths.groupBy("host").agg(F.sum("good").alias("good"), F.sum("n").alias("n"))
    total = hosts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    overall = total.good / total.n if total.n else 0.5
    hosts = hosts.withColumn("mean", F.lit(overall))
    weight = _strength(hosts, "mean")
    hosts = hosts.select("host", ((F.col("good") + weight * overall) / (F.col("n") + weight)).alias("host_share"))
    paths = paths.join(hosts, "host")
    weight = _strength(paths, "host_share")
    paths = paths.select("host", "path", "host_share", ((F.col("good") + weight * F.col("host_share")) / (F.col("n") + weight)).alias("path_share"))
    # The classifier already assumes the overall share, so only the path's difference from it is added.
    score = 1 / (1 + F.exp(-(_logit(F.col("evidence")) + _logit(F.col("path_share")) - _logit(F.lit(overall)))))
    return rows.join(paths, ["host", "path"]).select(
        "doc_id", "evidence", "host_share", "path_share", score.alias("score")).withColumn("keep", F.col("score") >= 0.5)
