"""Scan texts for secrets, with a random forest that removes false positives.

Every word that is long enough to be a credential is a candidate, and so is every shorter
value assigned to a credential name.  Words end at white space and also inside assignments
without spaces, so a name counts as a neighbour of its value however it is written.  A forest trained on
labelled findings judges it by its length, its changes between kinds of characters, how
much of it looks like dictionary words, the path it comes from and the words around it.
All work is done with DataFrame functions and Spark's own forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 16
MAX_TRAINING_ROWS = 20_000  # of each label
NAMES = r"(?i)(token|secret|passw|api.?key|credential|private.?key|auth)"
DUMMIES = r"(?i)(example|sample|dummy|placeholder|test)"
# White space; after a name and = or : (but not in https://); before the next name of a list of assignments.
_GAPS = (r"""\s+|(?<=[=:])(?<=[A-Za-z_][\w.-]{0,60}["']?[=:]{1,2})(?!//)(?=["']*[^\s=:"'])"""
         r"""|(?<=[,;&?])(?=["']?[A-Za-z_][\w.-]{0,60}["']?[=:])""")
_ASSIGNS = r"""[=:]>?\s*$"""
_NAMED_VALUE = NAMES + r"""[\w.-]*["'\]]*\s*[=:]{1,2}>?\s*$"""
_EDGES = r"^[^A-Za-z0-9+/_=-]+|[^A-Za-z0-9+/_=-]+$"
FEATURES = ["length", "changes", "digits", "capitals", "variety", "coverage", "path_depth", "path_dummy", "named", "assigned", "quoted", "dummy_near"]


def find_candidates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """One row per word that could be a credential: of at least ``LEAST_LENGTH`` characters, or assigned to a credential name.

    ``position`` counts the words of the text from 0; ``before`` and ``after`` hold its neighbours.
    A name with its = or : is a word of its own, also without a space after it.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    rows = docs.select(docs[id_column].alias("doc_id"), F.coalesce(docs[path_column].cast("string"), F.lit("")).alias("path"),
                       F.split(text, _GAPS).alias("words"))
    found = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("position"), w.alias("word"))),
                     lambda s: (F.length(s.word) >= LEAST_LENGTH) | F.get("words", s.position - 1).rlike(_ASSIGNS))
    near = lambda start, n: F.array_join(F.slice("words", F.greatest(start, F.lit(1)), n), " ")
    rows = rows.select("*", F.explode(found).alias("f")).select(
        "doc_id", "path", F.col("f.position").alias("position"), F.col("f.word").alias("word"),
        near(F.col("f.position") - 2, F.least(F.col("f.position"), F.lit(3))).alias("before"), near(F.col("f.position") + 2, 2).alias("after"))
    # Signs at the edges can belong to a password, so only quotes and what closes the assignment are taken off.
    quoted = F.regexp_extract("word", r"""^(["'])(.+?)\1""", 2)
    value = F.when(quoted != "", quoted).otherwise(F.regexp_replace("word", r"""^["']+|["']*[,;&)}\]]*$""", ""))
    named = F.col("before").rlike(_NAMED_VALUE)
    return (rows.withColumn("candidate", F.when(named, value).otherwise(F.regexp_replace("word", _EDGES, "")))
            .where((F.length("candidate") >= LEAST_LENGTH) | named & (F.length("candidate") > 0))
            .select("doc_id", "path", "position", "word", "candidate", "before", "after"))


def dictionary_pieces(texts: Column) -> Column:
    """The distinct three-letter pieces of a text's words, in lower case."""
    letters = F.regexp_replace(F.lower(F.coalesce(texts, F.lit(""))), r"[^\p{L}]+", " ")
    return F.array_distinct(F.filter(_pieces(letters), lambda p: ~p.contains(" ")))


def _pieces(word: Column) -> Column:
    letters = F.split(word, "")
    after = lambda n: F.slice(letters, n + 1, F.greatest(F.size(letters), F.lit(1)))
    join = lambda a, b: F.concat(a, b)
    pieces = F.zip_with(F.zip_with(letters, after(1), join), after(2), join)
    return F.filter(pieces, lambda p: F.length(p) == 3)  # null past the end


def add_features(candidates: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the forest's inputs.  ``dictionary`` has the column ``piece``, see ``dictionary_pieces``."""
    known = dictionary.select("piece").distinct().withColumn("known", F.lit(1))
    # Pieces carry a key instead of the word, so a very long word isn't repeated for each of them.
    candidates = candidates.withColumn("key", F.xxhash64("candidate"))
    covered = (candidates.select("key", "candidate").distinct().select("key", F.explode(_pieces(F.lower("candidate"))).alias("piece"))
               .join(known, "piece", "left").groupBy("key").agg(F.avg(F.coalesce("known", F.lit(0))).alias("coverage")))
    word, size = F.col("candidate"), F.length("candidate")
    kinds = F.translate(F.regexp_replace(F.regexp_replace(F.regexp_replace(word, r"\p{Lu}+", "A"), r"\p{Ll}+", "a"), r"[0-9]+", "0"), " ", "")
    share = lambda pattern: (size - F.length(F.regexp_replace(word, pattern, ""))) / size
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    around = F.concat_ws(" ", "before", "after")
    return candidates.join(covered, "key", "left").drop("key").withColumns({
        "coverage": F.coalesce("coverage", F.lit(0.0)),  # words of one or two letters have no pieces
        "length": F.log(size.cast("double")), "changes": (F.length(kinds) - 1) / size, "digits": share("[0-9]"), "capitals": share(r"\p{Lu}"),
        "variety": F.size(F.array_distinct(F.split(word, ""))) / F.least(size, F.lit(64)),
        "path_depth": F.size(F.split("path", "/")).cast("double"), "path_dummy": flag(F.col("path").rlike(DUMMIES)),
        "named": flag(F.col("before").rlike(NAMES)), "assigned": flag(F.col("before").rlike(_ASSIGNS) | F.col("word").rlike("[=:]['\"]")),
        "quoted": flag(F.col("word").rlike("^['\"]|['\"][^A-Za-z0-9]*$")), "dummy_near": flag(around.rlike(DUMMIES))})


def fit_forest(findings: DataFrame, max_rows: int = MAX_TRAINING_ROWS, trees: int = 30):
    """Train on findings with features and ``label`` (1: a secret); at most ``max_rows`` of each label, chosen by a hash.

    None if there are not both kinds of labels.
    """
    order = [F.xxhash64("doc_id", "position"), "doc_id", "position"]
    columns = [*FEATURES, F.col("label").cast("double").alias("label")]
    sample = findings.where("label = 1").orderBy(*order).limit(max_rows).select(*columns).unionByName(
        findings.where("label = 0").orderBy(*order).limit(max_rows).select(*columns))
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(sample).select("label", "features").cache()
    both = rows.select("label").distinct().count() == 2
    model = RandomForestClassifier(numTrees=trees, maxDepth=6, seed=1).fit(rows) if both else None
    rows.unpersist()
    return model


def judge(candidates: DataFrame, model, threshold: float = 0.5) -> DataFrame:
    """Per candidate with features: ``doc_id``, ``position``, ``candidate``, ``score`` and ``is_secret``.

    Without a model nothing can be told apart, so every candidate stays a finding with score 1.
    """
    if model is None:
        scored = candidates.withColumn("score", F.lit(1.0))
    else:
        scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(candidates))
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "position", "candidate", "score", (F.col("score") >= threshold).alias("is_secret"))
