"""Alignment of the tokens of two tokenizers over the same texts.

Tokens of both tokenizers are merged by the bytes at which they end. Where two end together the text
is cut, so every group holds the fewest tokens of both that cover the same bytes. The merge is
divided along its path: binary searches find where the path crosses evenly spaced diagonals, and the
pieces between them take the same number of steps, whatever the texts are like. All pieces of a
slice advance together, one vectorised step at a time; a group that begins in one piece and ends in
a later one is put together from the shared ends that the pieces find.

Counts of linked token pairs cover the whole corpus. Pairs above a share of all links, whose number
that share bounds, are sent to every task; links of rarer pairs are joined with their counts."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.llm.bpe import byte_letters
from shoplens.llm.storage import saved
from shoplens.llm.texts import slices
from shoplens.sources.tables import read_table

#: Steps of one piece of a merge.
PIECE = 512
#: A pair with at least one in so many links is frequent, so no more pairs than this are.
FREQUENT = 1 << 20
#: Bytes of text tokenized at once; a longer text is a slice of its own.
SLICE_BYTES = 1 << 19
#: How byte-level vocabularies split a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_PAIRS = "array<struct<a: int, b: int>>"


class ByteTokens:
    """Tokens of a byte-level BPE vocabulary in the JSON format of the tokenizers library. Strings of
    special tokens are ordinary text."""

    def __init__(self, definition: str):
        import tiktoken

        model = json.loads(definition)
        special = {t["content"] for t in model["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(value.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}
        self.encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text), np.int64)


class PieceTokens:
    """Tokens of a sentencepiece model, and the bytes that each stands for."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.pieces = [
            bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes = np.array(list(map(len, self.pieces)), np.int64)

    def encode(self, text: str) -> np.ndarray | None:
        """Ids, or None if the tokens don't stand for exactly a space and the text."""
        ids = self.model.encode(text)
        if b"".join(map(self.pieces.__getitem__, ids)) != b" " + text.encode():
            return None
        return np.array(ids, np.int64)


def shared_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all values that occur in both of two strictly rising arrays, by merging them in
    pieces of PIECE steps."""
    total = len(first) + len(second)
    never = np.iinfo(np.int64).max
    a = np.concatenate([first, np.full(PIECE + 1, never)])
    b = np.concatenate([second, [never]])
    diagonal = np.arange(0, total, PIECE)
    low, high = np.maximum(diagonal - len(second), 0), np.minimum(diagonal, len(first))
    while (low < high).any():
        middle = (low + high) // 2
        # Of equal values the first array's comes first.
        earlier = a[middle] <= b[np.clip(diagonal - middle - 1, 0, len(second))]
        low, high = np.where(earlier & (low < high), middle + 1, low), np.where(earlier, high, middle)
    x, y = low, diagonal - low
    found = np.full((PIECE, len(diagonal)), -1)
    for step in range(PIECE):
        takes_first = a[x] <= b[y]
        # The equal value of the first array was taken just before, be it in the piece before this one.
        same = ~takes_first & (a[x - 1] == b[y])
        found[step, same] = x[same] - 1
        x, y = x + takes_first, y + ~takes_first
    at = found.T.ravel()
    merged = np.flatnonzero(at >= 0)
    return at[merged], merged - at[merged] - 1


def decimals(count: int) -> np.ndarray:
    """Decimal digits of all numbers below `count`, one row each, with zero bytes before the first digit
    and one after the last for a mark."""
    places = 10 ** np.arange(len(str(count)) - 1, -1, -1)
    numbers = np.arange(count)[:, None]
    digits = np.where((numbers >= places) | (places == 1), 48 + numbers // places % 10, 0)
    return np.pad(digits, ((0, 0), (0, 1))).astype(np.uint8)


def _written(ids: np.ndarray, marks: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids one after another, each followed by its mark unless that is zero, as bytes; and where
    each begins, plus the end. `table` has the `decimals` of all ids."""
    digits = table[ids]
    digits[:, -1] = marks
    lengths = np.count_nonzero(table, axis=1)[ids] + (marks > 0)
    return digits[digits > 0], np.concatenate([[0], np.cumsum(lengths)])


def _aligned(texts: pa.Array, bytes_: ByteTokens, pieces: PieceTokens, table: np.ndarray) -> pa.StructArray:
    """Groups and links of every text of a slice."""
    ids_a, ids_b = [], []
    for text in texts.to_pylist():
        b = pieces.encode(text) if text else None
        ids_a.append(np.zeros(0, np.int64) if b is None else bytes_.encode(" " + text))
        ids_b.append(np.zeros(0, np.int64) if b is None else b)
    n_a, n_b = (np.array(list(map(len, x)), np.int64) for x in (ids_a, ids_b))
    a, b = np.concatenate([*ids_a, np.zeros(0, np.int64)]), np.concatenate([*ids_b, np.zeros(0, np.int64)])
    ends_a, ends_b = np.cumsum(bytes_.sizes[a]), np.cumsum(pieces.sizes[b])
    at_a, at_b = shared_ends(ends_a, ends_b)
    groups = np.diff(np.searchsorted(at_a, np.cumsum(n_a)), prepend=0)

    # A group is written as its tokens of the first tokenizer, then those of the second.
    before_b = np.concatenate([[0], at_b + 1])
    place_a = np.arange(len(a)) + before_b[np.searchsorted(at_a, np.arange(len(a)))]
    place_b = np.arange(len(b)) + (at_a + 1)[np.searchsorted(at_b, np.arange(len(b)))]
    ids = np.empty(len(a) + len(b), np.int64)
    marks = np.full(len(ids), ord(","), np.uint8)
    ids[place_a], ids[place_b] = a, b
    marks[place_a[at_a]], marks[place_b[at_b]] = ord("|"), ord(";")
    last = np.cumsum(n_a + n_b) - 1
    marks[last[n_a > 0]] = 0
    written, begins = _written(ids, marks, table)
    offsets = np.concatenate([[0], begins[last + 1]]) if len(last) else np.zeros(1, np.int64)
    text = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(written))
    pairs = pa.StructArray.from_arrays([pa.array(a[at_a], pa.int32()), pa.array(b[at_b], pa.int32())], names=["a", "b"])
    cuts = pa.array(np.concatenate([[0], np.cumsum(groups)]), pa.int32())
    columns = {"n_a": pa.array(n_a), "n_b": pa.array(n_b), "groups": text.cast(pa.string()), "links": pa.ListArray.from_arrays(cuts, pairs)}
    return pa.StructArray.from_arrays(list(columns.values()), names=list(columns))


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """`docs` as a struct `row` with the tokens of both tokenizers aligned.

    The first tokenizer (byte-level BPE, JSON) encodes a space and the text; the second (a sentencepiece
    model) adds that space itself. `n_a` and `n_b` count their tokens. `groups` is text like
    `a1,a2|b1;a3|b2,b3`: decimal ids of both for every shortest stretch that ends with a token of both.
    `links` are the pairs (`a`, `b`) of ids that end together, in order.

    A text that is null, empty or not restored exactly by the second tokenizer's tokens has no tokens,
    no links and an empty `groups`. A text is handled whole by one task, however long it is."""
    context = docs.sparkSession.sparkContext
    with open(byte_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        files = context.broadcast((one.read(), other.read()))

    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = ByteTokens(files.value[0]), PieceTokens(files.value[1])
        table = decimals(max(len(x.sizes) for x in tokenizers))
        for batch in batches:
            begin = 0
            for part in slices(batch.column("text"), SLICE_BYTES):
                found = _aligned(part, *tokenizers, table)
                row = batch.column("row").slice(begin, len(part))
                yield pa.RecordBatch.from_arrays([row, *found.flatten()], ["row", "n_a", "n_b", "groups", "links"])
                begin += len(part)

    added = StructType.fromDDL(f"n_a long, n_b long, groups string, links {_PAIRS}")
    return rows.mapInArrow(align, StructType([rows.schema["row"], *added]))


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of `links` (an array column of that name) occurs in the whole table: `a`, `b`,
    `n`, and `best`, whether no other pair with the same `b` occurs more often."""
    counts = saved(links.select(F.explode("links").alias("link")).groupBy("link.a", "link.b").agg(F.count(F.lit(1)).alias("n")))
    # One row per token of the second vocabulary.
    most = counts.groupBy("b").agg(F.max("n").alias("most"))
    return saved(counts.join(F.broadcast(most), "b").select("a", "b", "n", (F.col("n") == F.col("most")).alias("best")))


def link_scores(rows: DataFrame) -> DataFrame:
    """`rows` (a stored table with `links` and a unique `id`) without `links`, with `n_best`, the links whose pair is
    the most frequent one of its `b` in the whole table, and `count_sum`, the sum of the pairs' counts."""
    counts = pair_counts(rows)
    total = counts.agg(F.sum("n")).first()[0] or 0
    is_frequent = F.col("n") * FREQUENT >= total
    links = rows.select("id", F.explode("links").alias("link")).select("id", "link.*")
    found = links.join(F.broadcast(counts.where(is_frequent)), ["a", "b"], "left")
    # One row for all frequent links of a text, without a pair, and one for each of its rare pairs.
    rare = [F.when(F.col("n").isNull(), F.col(x)).alias(x) for x in "ab"]
    sums = F.sum(F.col("best").cast("long")).alias("n_best"), F.sum("n").alias("count_sum")
    found = saved(found.groupBy("id", *rare).agg(*sums, F.count(F.lit(1)).alias("times")))
    scored = found.where("a IS NOT NULL").select("id", "a", "b", "times").join(counts.where(~is_frequent), ["a", "b"])
    scored = scored.select("id", (F.col("best").cast("long") * F.col("times")).alias("n_best"), (F.col("n") * F.col("times")).alias("count_sum"))
    known = found.where("a IS NULL").select("id", "n_best", "count_sum")
    sums = known.union(scored).groupBy("id").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    others = [c for c in rows.columns if c != "links"]
    return rows.select(*others).join(sums, "id", "left").select(*others, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")])


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document the number of tokens, groups and links of a byte-level and a sentencepiece tokenizer,
    how common its links are in the corpus, and a digest of its groups. The vocabularies are
    `byte_bpe_50k.json` and `piece_bpe_32k.model` in the given folder, by default TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    links = F.size("links").cast("long")
    found = aligned_tokens(documents, *files).select(
        F.monotonically_increasing_id().alias("id"), F.col("row.doc_id").cast("long").alias("doc_id"), "n_a", "n_b",
        links.alias("n_groups"), links.alias("n_links"),
        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"), "links",
    )
    return link_scores(saved(found)).drop("id")
