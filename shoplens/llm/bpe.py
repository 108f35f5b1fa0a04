"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in exactly one token, and a token can follow another
only if no merge would ever have joined them across their border. So one pass over a word suffices:
at each position an automaton lists the vocabulary tokens that end there, and the one that is
compatible with the last token of the prefix before it is stored. Following the stored tokens back
from the end gives the ids that merging step by step would give.

Words repeat, so each Python worker remembers the encodings of a bounded number of words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from hashlib import sha256
from unicodedata import normalize

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.tables import read_table

#: Words whose encoding a worker remembers.
REMEMBERED_WORDS = 500_000
_SPACE = r"\p{White_Space}"


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself for
    printable Latin-1 characters, the next free one from U+0100 on for the others."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encoder of one vocabulary with an end-of-word suffix, in the JSON format of the tokenizers
    library (lower-cased, white space dropped, words split by the pattern in the file)."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.vocabulary: dict[str, int] = model["model"]["vocab"]
        self.suffix: str = model["model"]["end_of_word_suffix"]
        self.merges = {tuple(pair): rank for rank, pair in enumerate(model["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        pattern = model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", _SPACE)).findall
        self.letters = byte_letters()
        self.compatible: dict[tuple[str, str], bool] = {}
        self.remembered: dict[str, tuple[int, str, str]] = {}

    def __reduce__(self):
        raise TypeError("build the encoder in each worker from its definition")

    @cached_property
    def parts(self) -> dict[str, tuple[str, str]]:
        """The pair that each merged token is made of."""
        return {a + b: (a, b) for a, b in self.merges}

    @cached_property
    def endings(self) -> ahocorasick.Automaton:
        """Finds all tokens that end at each position, longest first, with their number of letters
        and whether they end a word. The last letter of a word is one symbol with the suffix, so
        tokens with the suffix are kept apart by a line feed."""
        automaton = ahocorasick.Automaton()
        for token in self.vocabulary:
            plain = token.removesuffix(self.suffix)
            ends_word = plain != token
            automaton.add_word(plain + "\n" * ends_word, (token, len(plain), ends_word))
        automaton.make_automaton()
        return automaton

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """Pieces of a token that touch its border at some time while it is merged, each with the
        rank of the merge that takes it up."""
        taken, pieces = float("inf"), []
        while True:
            pieces.append((token, taken))
            if token not in self.parts:
                return pieces
            taken = self.merges[self.parts[token]]
            token = self.parts[token][side]

    def can_follow(self, left: str, right: str) -> bool:
        """Whether the border between two tokens survives all merges. A merge across it happens if
        it ranks before those that take up its pieces; of equal ranks the left one comes first."""
        known = self.compatible.get((left, right))
        if known is None:
            known = not any(
                rank < taken_a and rank <= taken_b
                for a, taken_a in self._edge(left, 1)
                for b, taken_b in self._edge(right, 0)
                if (rank := self.merges.get((a, b))) is not None
            )
            self.compatible[left, right] = known
        return known

    def word_tokens(self, word: str) -> list[str]:
        """Tokens of one word without white space."""
        letters = "".join(self.letters[b] for b in word.encode())
        size = len(letters)
        last: list[tuple[str, int] | None] = [None] * (size + 1)
        known = self.compatible.get
        for end, (token, length, ends_word) in self.endings.iter(letters + "\n"):
            end += not ends_word
            # The last position is reached only by tokens with the suffix, and by one of them.
            if last[end] or (end == size and not ends_word):
                continue
            if end > length:
                before = last[end - length]
                if not before:
                    continue
                fits = known((before[0], token))
                if not (self.can_follow(before[0], token) if fits is None else fits):
                    continue
            last[end] = token, length
        tokens, end = [], size
        while end:
            token, length = last[end]
            tokens.append(token)
            end -= length
        return tokens[::-1]

    def _word(self, word: str) -> tuple[int, str, str]:
        tokens = self.word_tokens(word)
        found = len(tokens), " ".join(str(self.vocabulary[t]) for t in tokens), " ".join(tokens)
        if len(self.remembered) >= REMEMBERED_WORDS:
            self.remembered.clear()
        self.remembered[word] = found
        return found

    def encode(self, text: str) -> tuple[int, str, str]:
        """Number of tokens, ids joined by spaces, and the decoded text: the tokens joined by spaces,
        as the vocabulary has no decoder. Special tokens in the text stand for themselves."""
        found = []
        pieces = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text) if self.special else [text]
        for piece in pieces:
            if piece in self.special:
                found.append((1, str(self.special[piece]), piece))
                continue
            # Lower case letter by letter: a capital sigma is never a final one.
            plain = piece if piece.isascii() else regex.sub(_SPACE + "+", " ", normalize("NFC", piece)).replace("Σ", "σ")
            get = self.remembered.get
            found += [get(word) or self._word(word) for word in self.words(plain.lower())]
        if not found:
            return 0, "", ""
        counts, ids, tokens = zip(*found, strict=True)
        return sum(counts), " ".join(ids), " ".join(tokens)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text") -> DataFrame:
    """`docs` as a struct `row` with `n_tokens`, `ids` and `decoded`, both joined by spaces. A null
    text is empty and has no token."""
    return _encoded(docs, tokenizer_file, text, "n_tokens long, ids string, decoded string", lambda found: found)


def _encoded(docs: DataFrame, tokenizer_file: str, text: str, schema: str, result: Callable) -> DataFrame:
    """Columns of `schema` that `result` makes of each encoded text."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf(f"struct<{schema}>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = WordBpe(definition.value)
        names = [column.split()[0] for column in schema.split(", ")]
        for batch in batches:
            rows = [result(encoder.encode(x.as_py() or "")) for x in batch]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            kinds = [pa.int64() if " long" in column else pa.string() for column in schema.split(", ")]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    return docs.select(F.struct("*").alias("row"), encode(F.col(text)).alias("code")).select("row", "code.*")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of the text decoded from them.
    The vocabulary defaults to the word-level one in the folder TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = lambda found: (found[0], *(sha256(x.encode()).hexdigest() for x in found[1:]))
    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    found = _encoded(documents, path, "text", schema, digests)
    return found.select("row.doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
