"""Quality classifier trained from weak labels.

Heuristic labellers vote on every document or abstain.  Expectation-maximisation
estimates from their agreements how far each can be trusted, the posterior labels train
a hashed linear scorer, and that scorer judges all documents.  Low quality and toxicity
are two separate aspects with labellers and weights of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.text_arrays import PLAIN_BREAKS, PLAIN_VALUES, mix, releasing, stem_hashes, text_bytes, word_hashes, word_starts
from ledgerlake.session import new_work_path

# English insults that mark a text as toxic.
INSULTS = "clown disgusting idiot loser moron pathetic scum stupid trash worthless"

FEATURE_BITS = 18
TRAINING_ROWS = 12_000  # bound of the labelled rows and of the training sample
REVIEWED_SHARE = 0.4  # of the training sample, whatever share of all documents is reviewed
SHARD_ROWS = 3_000  # the sample is trained in parts of about this many rows
LEARNING_RATE, SPARSITY = 0.3, 0.01  # step size, and the pull of every weight towards 0
MAX_CUES = 20_000  # bound of the learned cue words
GOOD, BAD, ABSTAIN = 0, 1, -1
QUALITY_VOTES = ["letters", "symbols", "repetition", "table", "reviewer"]
TOXIC_VOTES = ["insults", "cue_words", "cue_stems", "reviewer"]

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
_LETTER = _UPPER | (_BYTES >= ord("a")) & (_BYTES <= ord("z"))
_SYMBOL = np.isin(_BYTES, [ord(c) for c in "!#$%&*+<=>@^_`{|}~"])
_STEPS = np.concatenate((np.arange(1, 20) / 20, np.arange(2, 11) / 2))


def _slots(hashes: np.ndarray, kind: int) -> np.ndarray:
    return ((hashes * np.uint64(2 * kind + 1)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def describe(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Style figures and the hashed features of a text: of its words, of their stems and of its style.

    The figures are the shares of upper case among letters and of symbols, bars and
    different words per word.
    """
    starts = word_starts(data, PLAIN_BREAKS)
    words = word_hashes(data, starts, PLAIN_VALUES)
    stems = [_slots(x, size) for size, x in stem_hashes(data, starts, (4, 6), PLAIN_VALUES).items()]
    found, n = np.bincount(data, minlength=256), max(1, len(words))
    style = np.array([found[_UPPER].sum() / max(1, found[_LETTER].sum()), found[_SYMBOL].sum() / n, found[0x7C] / n, len(np.unique(words)) / n])
    # Each step of a figure that the text reaches is a feature, so that a linear scorer can follow the figure.
    reached = np.nonzero(style[:, None] > _STEPS)
    return style, _slots(words, 1), np.concatenate(stems), _slots(mix((reached[0] * len(_STEPS) + reached[1]).astype(np.uint64)), 2)


def _vote(value: float, good_below: float, bad_above: float) -> int:
    return BAD if value > bad_above else GOOD if value < good_below else ABSTAIN


def votes(style: np.ndarray, words: np.ndarray, stems: np.ndarray, cues: dict[str, np.ndarray], review: tuple[int | None, int | None]) -> tuple[list[int], list[int]]:
    """What each labeller says about the quality and the toxicity of a text."""
    quality, toxic = review
    upper, symbols, bars, fresh = style
    has = lambda name, features: int(cues[name][features].any()) if cues[name].any() else ABSTAIN
    return [
        _vote(upper, 0.15, 0.3),
        _vote(symbols, 0.05, 0.25),
        _vote(1 - fresh, 0.7, 0.9),
        _vote(bars, 0.02, 0.15),
        ABSTAIN if quality is None else 1 - min(1, quality),
    ], [
        BAD if cues["insults"][words].any() else ABSTAIN,
        has("words", words),
        has("stems", stems),
        ABSTAIN if toxic is None else min(1, toxic),
    ]


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, prior: float = 0.1, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote patterns.

    ``patterns`` has a row per distinct combination of votes and ``counts`` its documents.
    Returns the chance of a BAD vote per labeller for good and for bad documents, and the
    posterior chance that a document with each pattern is bad.  Abstentions say nothing.
    """
    said = patterns != ABSTAIN
    bad_vote = np.stack([np.full(patterns.shape[1], 0.05), np.full(patterns.shape[1], 0.8)])
    posterior = np.zeros(len(patterns))
    for _ in range(rounds):
        chance = np.where(patterns[:, None, :] == BAD, bad_vote[None], 1 - bad_vote[None])
        log = np.where(said[:, None, :], np.log(chance), 0).sum(axis=2) + np.log([1 - prior, prior])
        posterior = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -50, 50)))
        for k, weight in enumerate((counts * (1 - posterior), counts * posterior)):
            # Pseudo-counts keep a labeller that rarely speaks near its starting accuracy.
            start = (0.05, 0.8)[k]
            bad_vote[k] = ((weight[:, None] * (patterns == BAD)).sum(0) + 5 * start) / ((weight[:, None] * said).sum(0) + 5)
        prior = float(np.clip((counts * posterior).sum() / max(1, counts.sum()), 0.001, 0.5))
    return bad_vote, posterior


def cue_support(reviewed: int, toxic: int) -> int:
    """Toxic documents that must share a feature before it counts as a cue.

    With fewer, some of the many features would occur in toxic documents only by chance.
    """
    share = min(0.5, max(1, toxic) / max(2, reviewed))
    return int(np.ceil(np.log((1 << FEATURE_BITS) / 0.05) / -np.log(share)))


def training_label(pattern: tuple[int, ...], posterior: dict[tuple[int, ...], float]) -> float:
    """Chance that a document is bad: the reviewer's word where there is one, else the labellers' posterior."""
    return float(pattern[-1]) if pattern[-1] != ABSTAIN else posterior[pattern]


def _train(rows: pd.DataFrame) -> pd.DataFrame:
    """Sparse logistic regression on the shard's posterior labels, one weight vector per aspect."""
    lengths = rows["features"].map(len).to_numpy()
    doc = np.repeat(np.arange(len(rows)), lengths)
    known, feature = np.unique(np.concatenate(rows["features"].to_list()), return_inverse=True)
    out = []
    for aspect in ("low", "toxic"):
        label = rows[aspect].to_numpy()
        # Both classes weigh the same, however rare the bad documents are.
        balance = label / max(1e-3, label.sum()) + (1 - label) / max(1e-3, (1 - label).sum())
        weights, seen, bias, bias_seen = np.zeros(len(known)), np.full(len(known), 1e-8), 0.0, 1e-8
        for _ in range(60):
            margin = np.bincount(doc, weights[feature], len(rows)) + bias
            error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label)
            slope = np.bincount(feature, error[doc], len(known))
            seen += slope**2
            bias_seen += error.sum() ** 2
            rate = LEARNING_RATE / np.sqrt(seen)
            weights -= rate * slope
            weights = np.sign(weights) * np.maximum(0, np.abs(weights) - rate * SPARSITY)
            bias -= LEARNING_RATE / np.sqrt(bias_seen) * error.sum()
        all_weights = np.zeros(1 << FEATURE_BITS, np.float32)
        all_weights[known] = weights
        out.append({"aspect": aspect, "bias": bias, "weights": all_weights.tobytes()})
    return pd.DataFrame(out)


def _chance(features: np.ndarray, weights: np.ndarray, bias: float) -> float:
    """A feature counts once, however often it occurs; most have no weight and are left out first."""
    telling = np.unique(features[weights[features] != 0])
    return float(1 / (1 + np.exp(-np.clip(weights[telling].sum() + bias, -30, 30))))


def _review(row_quality: pa.Scalar, row_toxic: pa.Scalar) -> tuple[int | None, int | None]:
    return row_quality.as_py(), row_toxic.as_py()


def training_sample(cast: DataFrame) -> tuple[DataFrame, int]:
    """The documents that the scorer learns from, with ``place``, a random number each, and about how many they are.

    ``cast`` has the votes on every document.  Reviewed documents fill a fixed share of the
    sample and others the rest, so that faults which only reviewers see are learned from a
    table of any size.  Where either are too few, all of them are taken.
    """
    reviewed = (F.element_at("low", -1) != ABSTAIN) | (F.element_at("toxic", -1) != ABSTAIN)
    placed = cast.withColumn("place", F.xxhash64(F.lit(7), "doc_id"))
    total, known = cast.agg(F.count(F.lit(1)), F.count_if(reviewed)).first()
    parts = [(known, REVIEWED_SHARE * TRAINING_ROWS), (total - known, (1 - REVIEWED_SHARE) * TRAINING_ROWS)]
    bounds = [int(min(1.0, wanted / max(1, rows)) * (1 << 20)) for rows, wanted in parts]
    sampled = placed.filter(F.pmod("place", F.lit(1 << 20)) < F.when(reviewed, bounds[0]).otherwise(bounds[1]))
    return sampled, int(sum(min(part) for part in parts))


Models = dict[str, tuple[np.ndarray, float]]


def train_models(docs: DataFrame, labels: DataFrame) -> Models:
    """Learn weights and bias for low quality and for toxicity from all documents' votes.

    ``labels`` (doc_id, quality, toxic) are reviewed documents; a bounded sample of them
    teaches the cue labellers and is one voter of its own.  The scorer is fitted on a
    bounded sample of the documents, see ``training_sample``.
    """
    spark = docs.sparkSession
    work = new_work_path(spark, "quality")
    reviewed = labels.select(F.col("doc_id").alias("label_id"), "quality", "toxic").orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    base = docs.select("doc_id", "text")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(text_bytes(text)) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["toxic"], *(pa.array([x[i] for x in found], pa.list_(pa.int32())) for i in (1, 2))],
                names=["toxic", "words", "stems"],
            )

    seen = base.join(F.broadcast(reviewed), F.col("doc_id") == F.col("label_id")).select("text", "toxic")
    seen.mapInArrow(releasing(features), "toxic int, words array<int>, stems array<int>").write.parquet(f"{work}/reviewed")
    cues = {"insults": np.zeros(1 << FEATURE_BITS, bool)}
    cues["insults"][_slots(word_hashes(np.frombuffer(INSULTS.encode(), np.uint8), values=PLAIN_VALUES), 1)] = True
    seen_rows, seen_bad = spark.read.parquet(f"{work}/reviewed").agg(F.count("toxic"), F.sum("toxic")).first()
    for kind in ("words", "stems"):
        counted = spark.read.parquet(f"{work}/reviewed").select("toxic", F.explode(F.array_distinct(kind)).alias("feature")).groupBy("feature")
        least = cue_support(seen_rows, seen_bad or 0)
        strong = counted.agg(F.count("*").alias("n"), F.sum("toxic").alias("bad")).filter(f"bad >= {least} and bad >= 0.95 * n").orderBy(F.desc("bad"), "feature")
        cues[kind] = np.zeros(1 << FEATURE_BITS, bool)
        cues[kind][[r["feature"] for r in strong.limit(MAX_CUES).collect()]] = True

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = []
            for text, quality, toxic in zip(batch["text"], batch["quality"], batch["toxic"], strict=True):
                style, words, stems, _ = describe(text_bytes(text))
                said.append(votes(style, words, stems, cues, _review(quality, toxic)))
            kind = pa.list_(pa.int32())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([x[0] for x in said], kind), pa.array([x[1] for x in said], kind)], names=["doc_id", "low", "toxic"])

    voted = base.join(F.broadcast(reviewed), F.col("doc_id") == F.col("label_id"), "left").select("doc_id", "text", "quality", "toxic")
    voted.mapInArrow(releasing(vote), "doc_id long, low array<int>, toxic array<int>").write.parquet(f"{work}/votes")
    cast = spark.read.parquet(f"{work}/votes")
    posteriors = {}
    for aspect in ("low", "toxic"):
        found = cast.groupBy(aspect).count().collect()
        if found:
            patterns = np.array([r[aspect] for r in found])
            _, chance = estimate_accuracies(patterns, np.array([r["count"] for r in found], float))
            posteriors[aspect] = {tuple(p): float(c) for p, c in zip(patterns.tolist(), chance, strict=True)}

    def training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(np.concatenate(describe(text_bytes(text))[1:])) for text in batch["text"]]
            chance = [[training_label(tuple(v.as_py()), posteriors[a]) for v in batch[a]] for a in ("low", "toxic")]
            yield pa.RecordBatch.from_arrays(
                [batch["shard"], pa.array(found, pa.list_(pa.int32())), *map(pa.array, chance)],
                names=["shard", "features", "low", "toxic"],
            )

    sampled, size = training_sample(cast)
    sampled = sampled.withColumnRenamed("doc_id", "label_id")
    shards = size // SHARD_ROWS + 1
    rows = base.join(F.broadcast(sampled), F.col("doc_id") == F.col("label_id")).select(
        "text", F.pmod(F.shiftright("place", 20), F.lit(shards)).alias("shard"), "low", "toxic"
    )
    trained = (
        rows.mapInArrow(releasing(training_rows), "shard long, features array<int>, low double, toxic double")
        .groupBy("shard")
        .applyInPandas(_train, "aspect string, bias double, weights binary")
        .collect()
    )
    # Shards are trained apart and their weights averaged.  Without documents nothing counts as bad.
    empty = (np.zeros(1 << FEATURE_BITS, np.float32), -1.0)
    mean = lambda rows: (np.mean([np.frombuffer(r["weights"], np.float32) for r in rows], axis=0), float(np.mean([r["bias"] for r in rows])))
    return {a: mean(rows) if (rows := [r for r in trained if r["aspect"] == a]) else empty for a in ("low", "toxic")}


def _judge(texts: pa.Array, models: Models) -> list[list[float]]:
    """Chances of low quality and of toxicity per text; 0 for null and empty texts."""
    chances: list[list[float]] = [[], []]
    for text in texts:
        data = text_bytes(text)
        features = np.concatenate(describe(data)[1:]) if len(data) else None
        for aspect, out in zip(("low", "toxic"), chances, strict=True):
            out.append(0.0 if features is None else _chance(features, *models[aspect]))
    return chances


def keep_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that are neither of low quality nor toxic.

    A document is kept unless one of the chances exceeds one half.  Null and empty texts
    have no features and are kept.  Repeated rows are judged alike.
    """
    models = train_models(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, toxic = map(np.array, _judge(batch["text"], models))
            yield batch.filter(pa.array((low <= 0.5) & (toxic <= 0.5), pa.bool_()))

    return docs.mapInArrow(releasing(keep), docs.schema)


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Judge every document as ``keep_documents`` does: doc_id, p_low_quality, p_toxic and kept."""
    models = train_models(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chances = [pa.array(x, pa.float64()) for x in _judge(batch["text"], models)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *chances], names=["doc_id", "p_low_quality", "p_toxic"])

    scored = docs.select("doc_id", "text").mapInArrow(releasing(score), "doc_id long, p_low_quality double, p_toxic double")
    return scored.withColumn("kept", (F.col("p_low_quality") <= 0.5) & (F.col("p_toxic") <= 0.5))
