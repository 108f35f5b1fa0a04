"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to two bytes long with the counts of the bytes that
followed them. A byte costs the code length that the longest known context gives it; where that
context has never seen the byte, an escape is paid and the next shorter context decides. The
language whose tree codes the whole text in the fewest bits is predicted.

Statistics are frozen after training, so the cost of a byte after two given bytes is a constant:
the trees are unfolded once into a table of code lengths, and scoring is a lookup per byte.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.texts import SLICE_BYTES, flat_utf8
from shoplens.sources.tables import read_table

#: Byte classes: the 63 most frequent bytes of the training texts and one class for the others.
SYMBOLS = 64
#: Training texts per language; a language with fewer gives all it has.
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"
#: A text is in no learned language if its bytes cost so many times the median of labelled texts.
FAR_ABOVE = 3.0
#: Share of the labelled texts that may cost too much; the limit rises until they are no more.
REJECTED = 0.001
#: Bytes that a text may cost beyond its own, because a few bytes tell little.
SPARE_BYTES = 16


@dataclass(frozen=True)
class LanguageModel:
    """Learned languages, the class of each byte, and bits[a * 64**2 + b * 64 + c, language] for
    byte class c after a and b."""

    languages: list[str]
    classes: np.ndarray
    bits: np.ndarray


def _count_runs(batches):
    """Counts of three-byte runs per language. A text starts after two spaces."""
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for lang in set(languages):
            texts = batch.column("text").filter(pa.array([x == lang for x in languages]))
            data = np.frombuffer("".join(f"  {t}" for t in texts.to_pylist()).encode(), np.uint8)
            wide = data.astype(np.int32)
            runs, counts = np.unique((wide[:-2] << 16) | (wide[1:-1] << 8) | wide[2:], return_counts=True)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(runs), "run": runs, "n": counts})


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits of every byte class after every two classes, from counts[a, b, c] of one language."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for level in (counts.sum((0, 1)), counts.sum(0), counts):
        total = level.sum(-1, keepdims=True)
        kinds = (level > 0).sum(-1, keepdims=True)
        # An unknown context costs nothing to leave; a known one keeps one escape count per byte kind.
        escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
        chance = np.where(level > 0, level / np.maximum(total + kinds, 1), escape * chance)
    return -np.log2(chance).reshape(-1)


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Learn one context tree per language from `text` and `lang` of a bounded sample.

    Rows with a null text or language teach nothing. With no usable row the model knows no
    language. The driver receives counts of byte runs, whose number the byte classes bound."""
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros(256, np.int64), np.zeros((SYMBOLS**3, 0), np.float32))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, texts_per_language / n)])
    runs = (
        usable.where(F.rand(7) < share[F.col("lang")])
        .mapInArrow(_count_runs, "lang string, run int, n long")
        .groupBy("lang", "run")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(runs["lang"].unique())
    run, n = runs["run"].to_numpy(), runs["n"].to_numpy()
    frequent = np.argsort(-np.bincount(run & 255, n, 256), kind="stable")[: SYMBOLS - 1]
    classes = np.full(256, SYMBOLS - 1)
    classes[frequent] = np.arange(SYMBOLS - 1)
    code = (classes[run >> 16] * SYMBOLS + classes[(run >> 8) & 255]) * SYMBOLS + classes[run & 255]
    tables = []
    for lang in languages:
        own = (runs["lang"] == lang).to_numpy()
        counts = np.bincount(code[own], n[own], SYMBOLS**3)
        tables.append(code_lengths(counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)))
    bits = np.stack(tables, axis=1)
    # A byte of the common class also costs its choice within the class, the same in every language.
    bits[SYMBOLS - 1 :: SYMBOLS] += np.log2(257 - SYMBOLS)
    return LanguageModel(languages, classes, bits.astype(np.float32))


def text_bits(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Code length of each whole text under each language."""
    total = np.zeros((len(offsets) - 1, len(model.languages)))
    classes = model.classes.astype(np.int32)
    space = classes[0x20]
    for begin in range(0, len(data), SLICE_BYTES):
        end = min(begin + SLICE_BYTES, len(data))
        last = classes[data[max(begin - 2, 0) : end]]
        last = np.concatenate([np.full(max(2 - begin, 0), space, np.int32), last])
        before2, before1, now = last[:-2].copy(), last[1:-1].copy(), last[2:]
        low, high = np.searchsorted(offsets, begin), np.searchsorted(offsets, end)
        starts = offsets[low:high] - begin
        before2[starts] = before1[starts] = space
        seconds = offsets[np.searchsorted(offsets, begin - 1) : np.searchsorted(offsets, end - 1)] - begin + 1
        before2[seconds] = space
        costs = model.bits[(before2 * SYMBOLS + before1) * SYMBOLS + now]
        text = np.searchsorted(offsets, begin, "right") - 1
        cuts = np.unique(np.concatenate([[0], starts]))
        owners = np.searchsorted(offsets, cuts + begin, "right") - 1
        assert owners[0] == text
        total[owners] += np.add.reduceat(costs, cuts, axis=0, dtype=np.float64)
    return total


def predicted_language(model: LanguageModel, text: Column) -> Column:
    """Struct of `lang`, `score` and `bits` for a text column. The score is the probability of the
    language given the text when all languages are equally likely beforehand; `bits` is the code length of
    the text in that language.

    A null text, an empty one and one without any letter are `und` with score 0, as is every text
    under a model that knows no language."""
    shared = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double, bits: double>")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        bits = text_bits(known, *flat_utf8(texts))
        best = bits.argmin(1)
        score = 1 / np.exp2(np.minimum(bits.min(1, keepdims=True) - bits, 0)).sum(1)
        names = pa.array(known.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score), pa.array(bits.min(1))], names=["lang", "score", "bits"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits"))
    if not model.languages:
        return unknown
    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    return F.when(has_letter, predict(F.when(has_letter, text))).otherwise(unknown)


def _held_out(doc_id: str = "doc_id") -> Column:
    """A third of all documents, by id, never teaches; nor does a document without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document with its score, and whether the document was held
    out of training."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.where(~_held_out()))
    found = documents.select("doc_id", _held_out().alias("held_out"), predicted_language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def most_bits(model: LanguageModel, labelled: DataFrame) -> float:
    """Bits per byte that a text in a learned language costs at most, from labelled texts that did not
    teach the model. Without any there is no limit."""
    texts = labelled.where("lang IS NOT NULL AND length(text) > 0")
    each = predicted_language(model, F.col("text"))["bits"] / (F.octet_length("text") + SPARE_BYTES)
    median, highest = texts.select(each.alias("bits")).where("bits > 0").agg(
        F.percentile_approx("bits", 0.5), F.percentile_approx("bits", 1 - REJECTED, 100_000)
    ).first()
    return float("inf") if median is None else max(FAR_ABOVE * median, highest)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach. Those that are `und` go, and so do
    texts in other languages and encoded or random text, whose code length is far above that of
    labelled documents. Columns are unchanged."""
    model = fit_languages(docs.where(~_held_out()))
    limit = most_bits(model, docs.where(_held_out()))
    found = predicted_language(model, F.col("text"))
    allowed = limit * (F.octet_length("text") + SPARE_BYTES)
    kept = docs.select(F.struct("*").alias("row"), found.alias("found"), allowed.alias("allowed"))
    return kept.where((F.col("found.lang") != UNDETERMINED) & (F.col("found.bits") <= F.col("allowed"))).select("row.*")
