"""Toxicity scores from a small convolutional text classifier, trained with numpy.

Words are hashed to embeddings.  Filters over one, two and three words in a row are
max-pooled over the whole text, whatever its length, and feed a logistic output.
All labelled rows take part in training.  They are dealt into shards of bounded size, each of
which trains its own copy of the model; after every round the copies are averaged.
Decision thresholds are calibrated per language on labelled rows kept out of training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlens.llm.words import packed, slices, split_words
from meterlens.session import fresh_path

BUCKETS = 1 << 16
DIMENSIONS = 8
FILTERS = 8
WIDTHS = (1, 2, 3)
PADDING = BUCKETS  # an extra word whose embedding stays zero
SHARD_ROWS = 12_000
SHARD_BYTES = 32 << 20  # of text
EPOCHS = 8
ROUNDS = 4  # of training in shards, if there are several
PARTS = 16  # of a model, which are averaged apart
_SHARD = "shard int, langs array<string>, toxic binary, held binary, counts binary, words binary"


def _padded(buckets: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all words, each text followed by padding, and where each text begins."""
    pad = max(WIDTHS)
    offsets = np.concatenate([[0], np.cumsum(counts + pad)])
    tokens = np.full(offsets[-1], PADDING, np.int64)
    tokens[np.arange(len(buckets)) + pad * np.repeat(np.arange(len(counts)), counts)] = buckets
    return tokens, offsets


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every word, and the number of words of each text."""
    words = split_words(texts, lower=True, punctuation=True)
    return (words.hashes >> np.uint64(48)).astype(np.uint16), np.diff(words.offsets)


@dataclass
class ToxicityModel:
    """Weights of the classifier and its decision thresholds."""

    embeddings: np.ndarray
    filters: list[np.ndarray]  # per width: width x dimensions x filters
    biases: np.ndarray
    weights: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.5

    def values(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([x.ravel() for x in (self.embeddings, *self.filters, self.biases, self.weights, np.array([self.intercept]))])

    def moved(self, change: np.ndarray) -> ToxicityModel:
        """The model with ``change`` added to its ``values``."""
        weights = [self.embeddings, *self.filters, self.biases, self.weights]
        parts = np.split(self.values() + change, np.cumsum([x.size for x in weights]))
        embeddings, *filters, biases, output = (p.reshape(x.shape) for p, x in zip(parts, weights))
        return ToxicityModel(embeddings, filters, biases, output, float(parts[-1][0]))

    def tables(self) -> list[np.ndarray]:
        """Each filter's response to each word at each place, so that scoring only looks up and adds."""
        return [np.einsum("bd,kdf->kbf", self.embeddings, f).astype(np.float32) for f in self.filters]

    def scores(self, buckets: np.ndarray, counts: np.ndarray, tables: list[np.ndarray]) -> np.ndarray:
        """Probability of being toxic for each text, given its number of words and their buckets."""
        tokens, offsets = _padded(buckets, counts)
        pooled = []
        for table in tables:
            total = table[0][tokens]
            for k in range(1, len(table)):
                total[:-k] += table[k][tokens[k:]]
            if len(table) > 1:  # windows that start in the last padding reach into the next text
                for k in range(1, len(table)):
                    total[offsets[1:] - k] = -np.inf
            pooled.append(np.maximum.reduceat(total, offsets[:-1]))
        hidden = np.maximum(np.concatenate(pooled, axis=1) + self.biases, 0)
        return 1 / (1 + np.exp(-(hidden @ self.weights + self.intercept)))


def _seen(tokens: np.ndarray, offsets: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each label, the number of texts with each word."""
    seen = np.zeros((2, BUCKETS + 1))
    for i, label in enumerate(labels):
        seen[int(label), np.unique(tokens[offsets[i]:offsets[i + 1]])] += 1
    return seen


def _word_odds(seen: np.ndarray) -> np.ndarray:
    """Log odds of a label given a word, shrunk for rare words: where the first embedding dimension starts."""
    rate = (seen + 0.5) / (seen[:, PADDING:] + 1)  # every text has padding
    total = seen.sum(axis=0)
    odds = np.log(rate[1] / rate[0]) * total / (total + 5)
    odds[PADDING] = 0
    return odds


def _untrained(rng: np.random.Generator) -> ToxicityModel:
    embeddings = rng.normal(0, 0.05, (BUCKETS + 1, DIMENSIONS))
    embeddings[PADDING] = 0
    filters = [rng.normal(0, 0.3, (w, DIMENSIONS, FILTERS)) for w in WIDTHS]
    for f in filters:
        f[:, 0, : FILTERS // 2] += 1
    return ToxicityModel(embeddings, filters, np.full(len(WIDTHS) * FILTERS, -0.2), rng.normal(0.2, 0.1, len(WIDTHS) * FILTERS), -2.0)


def train(buckets: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 32, rate: float = 0.03,
          seed: int = 1, start: ToxicityModel | None = None) -> ToxicityModel:
    """Fit the classifier by stochastic gradient descent with per-weight step sizes, from scratch or from ``start``."""
    rng, labels = np.random.default_rng(seed), np.asarray(labels, int)
    tokens, offsets = _padded(buckets, counts)
    model = start.moved(0) if start else _untrained(rng)
    embeddings, filters = model.embeddings, model.filters
    if not start:
        embeddings[:, 0] += _word_odds(_seen(tokens, offsets, labels)) / 4
    square = {"e": np.full_like(embeddings, 1e-3), "b": np.full_like(model.biases, 1e-3), "w": np.full_like(model.weights, 1e-3)}
    square |= {i: np.full_like(f, 1e-3) for i, f in enumerate(filters)}

    def step(name, values, gradient, at=slice(None)):
        square[name][at] += gradient**2
        values[at] -= rate * gradient / np.sqrt(square[name][at])

    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
            pooled, places = np.empty((len(chosen), len(WIDTHS) * FILTERS)), np.empty((len(chosen), len(WIDTHS) * FILTERS), int)
            for row, i in enumerate(chosen):
                start, stop = offsets[i], offsets[i + 1]
                vectors = embeddings[tokens[start:stop]]
                for w, kernel in zip(WIDTHS, filters, strict=True):
                    size, columns = stop - start - w + 1, slice(FILTERS * (w - 1), FILTERS * w)
                    response = sum(vectors[k:k + size] @ kernel[k] for k in range(w))
                    best = response.argmax(axis=0)
                    places[row, columns] = start + best
                    pooled[row, columns] = response[best, np.arange(FILTERS)]
            hidden = np.maximum(pooled + model.biases, 0)
            error = 1 / (1 + np.exp(-(hidden @ model.weights + model.intercept))) - labels[chosen]
            back = error[:, None] * model.weights * (hidden > 0) / len(chosen)
            moves = {}
            for w, kernel in zip(WIDTHS, filters, strict=True):
                columns, gradient = slice(FILTERS * (w - 1), FILTERS * w), np.zeros_like(kernel)
                for k in range(w):
                    words, own = tokens[places[:, columns] + k], back[:, columns]
                    gradient[k] = np.einsum("nfd,nf->df", embeddings[words], own)
                    change = own[:, :, None] * kernel[k].T[None]
                    for word, c in zip(words.ravel(), change.reshape(-1, DIMENSIONS), strict=True):
                        if word != PADDING and c.any():
                            moves[word] = moves.get(word, 0) + c
                step(w - 1, kernel, gradient)
            if moves:
                step("e", embeddings, np.array(list(moves.values())), np.fromiter(moves, int))
            step("w", model.weights, (hidden * error[:, None]).mean(axis=0) + 1e-4 * model.weights)
            step("b", model.biases, back.sum(axis=0))
            model.intercept -= 0.1 * error.mean()
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray, rows: np.ndarray) -> float:
    """The threshold with the best F1; halfway between the two scores it separates.

    Of each distinct score, ``rows`` have it, ``toxic`` of them with label 1.
    """
    order = np.argsort(-scores)
    ranked, hits = scores[order], np.cumsum(toxic[order])
    at = int((2 * hits / (np.cumsum(rows[order]) + toxic.sum())).argmax())
    return float((ranked[at] + (ranked[at + 1] if at + 1 < len(ranked) else 0)) / 2)


def _shard(table: pa.Table) -> pa.Table:
    """All rows of a shard in one, in the order of their ids; every fourth is held back for calibration."""
    table = table.sort_by("doc_id")
    words = [np.frombuffer(w, np.uint16) for w in table["words"].to_pylist()]
    return pa.table({"shard": table["shard"][:1], "langs": pa.array([table["lang"].to_pylist()], pa.list_(pa.string())),
                     "toxic": [table["toxic"].to_numpy().astype(np.int8).tobytes()], "held": [(np.arange(len(table)) % 4 == 3).tobytes()],
                     "counts": [np.array([len(w) for w in words], np.int64).tobytes()], "words": [np.concatenate(words).tobytes()]})


def _part_of_shard(row: dict, held: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, their number per text, labels and languages of a shard's held back or other rows."""
    chosen, counts = np.frombuffer(row["held"], bool) == held, np.frombuffer(row["counts"], np.int64)
    words = np.frombuffer(row["words"], np.uint16)[np.repeat(chosen, counts)]
    return words, counts[chosen], np.frombuffer(row["toxic"], np.int8)[chosen], np.array(row["langs"], object)[chosen]


def _summed(shards: DataFrame, values_of) -> tuple[np.ndarray, np.ndarray]:
    """Sums over all shards of the row of numbers that ``values_of`` makes of each, and how many were not 0."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            words, counts, toxic, _ = _part_of_shard(row, held=False)
            if len(toxic):
                parts = [p.tobytes() for p in np.array_split(values_of(words, counts, toxic).astype(np.float32), PARTS)]
                yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(parts, pa.binary())], names=["part", "numbers"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for part, numbers in ((p, x) for b in batches for p, x in zip(b["part"].to_pylist(), b["numbers"].to_pylist())):
            numbers = np.frombuffer(numbers, np.float32).astype(float)
            total, n = sums.get(part, (0, 0))
            sums[part] = total + numbers, n + (numbers != 0)
        for part, (total, n) in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()]), pa.array([n.astype(float).tobytes()])], names=["part", "total", "n"])

    rows = (shards.mapInArrow(split, "part int, numbers binary").repartitionById(PARTS, "part")
            .mapInArrow(add, "part int, total binary, n binary").collect())  # of fixed size
    return tuple(np.concatenate([np.frombuffer(r[c], float) for r in sorted(rows)]) for c in ("total", "n"))


def _trained_in_shards(shards: DataFrame) -> ToxicityModel:
    """Train a copy of the model in every shard, round by round; each weight moves by the mean of the copies that changed it."""
    model = _untrained(np.random.default_rng(1))
    seen, _ = _summed(shards, lambda words, counts, toxic: _seen(*_padded(words, counts), toxic).ravel())
    model.embeddings[:, 0] += _word_odds(seen.reshape(2, -1)) / 4
    for i in range(ROUNDS):
        given = shards.sparkSession.sparkContext.broadcast(model)  # of fixed size
        total, n = _summed(shards, lambda words, counts, toxic: train(
            words, counts, toxic, EPOCHS // ROUNDS, seed=i, start=given.value).values() - given.value.values())
        model = model.moved(total / np.maximum(n, 1))
    return model


def _labelled_words(docs: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Hashed words and label of each labelled document, written once."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", 1 << 20)):
            buckets, counts = _buckets(part["text"])
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), packed(buckets, np.concatenate([[0], np.cumsum(counts)]))], names=[*kept, "words"])

    label = F.col("toxic").cast("int").alias("toxic")
    if labels is None:
        docs = docs.where("toxic IN (0, 1)")
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"), *([label] if labels is None else []))
    docs = docs.withColumns({"size": F.octet_length("text").cast("bigint"), "dealt": F.xxhash64("doc_id", "text")})
    kept = [c for c in docs.columns if c != "text"]
    words = docs.mapInArrow(hashed, ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in docs.schema if f.name != "text") + ", words binary")
    if labels is not None:
        # Labels grow with the documents, so they are merged at any size instead of broadcast while they are few.
        words = words.join(labels.where("toxic IN (0, 1)").select(F.col("doc_id").cast("bigint"), label).hint("merge"), "doc_id")
    path = fresh_path(docs.sparkSession, "labelled-words")
    words.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit_toxicity(labelled: DataFrame, shard_rows: int = SHARD_ROWS, least_toxic: int = 15, labels: DataFrame | None = None) -> ToxicityModel:
    """Train on all rows with ``doc_id``, ``text``, ``lang`` and ``toxic`` (0 or 1).

    With ``labels``, a table of ``doc_id`` and ``toxic``, the documents need no ``toxic`` of their
    own.  They are joined as hashed words, so that no text is shuffled.

    Every fourth row calibrates the thresholds instead.  A language with fewer than
    ``least_toxic`` toxic calibration rows gets the common threshold.  Without any labelled row
    of either kind no text is toxic.  Up to ``shard_rows`` rows are trained on in one piece.
    """
    spark, words = labelled.sparkSession, _labelled_words(labelled, labels)
    n, size, kinds = words.agg(F.count("*"), F.sum("size"), F.count_distinct("toxic")).first()
    if kinds < 2:
        model = _untrained(np.random.default_rng(1))
        model.threshold = 2.0
        return model
    n_shards = max(-(-n // shard_rows), -(-(size or 0) // SHARD_BYTES))
    path = fresh_path(spark, "training-shards")
    (words.select(F.pmod("dealt", F.lit(n_shards)).cast("int").alias("shard"), "doc_id", "lang", "toxic", "words")
     .repartitionById(n_shards, "shard").groupBy("shard").applyInArrow(_shard, _SHARD).write.parquet(path))
    shards = spark.read.parquet(path)
    if n_shards == 1:
        words, counts, toxic, _ = _part_of_shard(shards.first().asDict(), held=False)
        model = train(words, counts, toxic)
    else:
        model = _trained_in_shards(shards)
    _calibrate(model, shards, None if n_shards == 1 else 4, least_toxic)
    return model


def _calibrate(model: ToxicityModel, shards: DataFrame, digits: int | None, least_toxic: int) -> None:
    """Set the thresholds from all rows held back, by their scores rounded to ``digits``."""
    given = shards.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = given.value.tables()
        for row in (r for b in batches for r in b.to_pylist()):
            words, counts, toxic, langs = _part_of_shard(row, held=True)
            if len(toxic):
                scores = given.value.scores(words, counts, tables)
                yield pa.RecordBatch.from_arrays([pa.array(langs.tolist(), pa.string()), pa.array(scores if digits is None else scores.round(digits), pa.float64()),
                                                  pa.array(toxic.astype(np.int64))], names=["lang", "score", "toxic"])

    found = (shards.mapInArrow(score, "lang string, score double, toxic bigint").groupBy("lang", "score")
             .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).toPandas())  # a row per language and rounded score at most
    if found.toxic.sum():
        threshold = lambda x: best_threshold(x.index.to_numpy(), x.toxic.to_numpy(), x.rows.to_numpy())
        model.threshold = threshold(found.groupby("score")[["toxic", "rows"]].sum())
        for lang, own in found.groupby("lang"):
            if own.toxic.sum() >= least_toxic:
                model.thresholds[lang] = threshold(own.groupby("score")[["toxic", "rows"]].sum())


def _judged(part: pa.RecordBatch, model: ToxicityModel, tables: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each row's score, and whether it reaches its language's threshold."""
    scores = model.scores(*_buckets(part["text"]), tables)
    return scores, scores >= np.array([model.thresholds.get(x, model.threshold) for x in part["lang"].to_pylist()])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                   lang_column: str = "lang") -> DataFrame:
    """Per row: its id, ``score`` (0 to 1) and ``toxic``, whether it reaches its language's threshold.

    The score depends on the text alone; null and empty texts are scored like texts without
    known words.  Rows keep their ids as they are, repeated or null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        tables = own.tables()
        for part in (p for b in batches for p in slices(b, "text", 1 << 20)):
            scores, toxic = _judged(part, own, tables)
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(scores, pa.float64()), pa.array(toxic)],
                                             names=["doc_id", "score", "toxic"])

    return docs.select(docs[id_column].cast("bigint").alias("doc_id"), docs[text_column].cast("string").alias("text"),
                       docs[lang_column].cast("string").alias("lang")).mapInArrow(score, "doc_id bigint, score double, toxic boolean")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not scored as toxic.  Rows without an id are kept."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # of fixed size

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = shared.value.tables()
        for part in (p for b in batches for p in slices(b, "text", 1 << 20)):
            _, toxic = _judged(part, shared.value, tables)
            yield part.filter(pa.array(~toxic | part["doc_id"].is_null().to_numpy(zero_copy_only=False)))

    return docs.mapInArrow(keep, docs.schema)
