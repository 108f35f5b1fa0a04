"""Personal data in texts: strict patterns plus spans that a boosted-tree model adds.

Wide generators propose overlapping candidates for mail addresses, IP addresses, card numbers and
phone numbers. Numbers are proposed from every group of digits on, over one to six groups, so that two
numbers side by side are each among the candidates. Gradient-boosted trees score a candidate from its
format and the characters around it, and a threshold per kind, calibrated on examples kept out of
training, selects those that join the spans of the strict patterns.

The model learns from made sentences: numbers and addresses in the forms in which people write them,
and other numbers, such as dates, counts and book numbers, in theirs. It is therefore the same for every
corpus. The trees become one column expression, so documents are redacted in a single pass without a
shuffle and without Python. Work grows in proportion to a text's length and its spans."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import saved
from shoplens.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
_MAIL_CHAR = "A-Za-z0-9._%+-"
#: Strict patterns. A mail address can only begin where a run of its characters does or where the
#: match before it ended, which keeps long runs from being tried at every character.
STRICT = {
    "email": rf"(?:\G|(?<![{_MAIL_CHAR}]))[{_MAIL_CHAR}]++@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)",
    "card": r"[0-9]([\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Candidate generators of addresses.
WIDE = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}+(@| ?[\[(]at[\])] ?)[\p{L}\p{N}-]++((\.| ?[\[(]dot[\])] ?)[\p{L}\p{N}-]++)++",
    "ip": r"[0-9]++( ?\. ?[0-9]++){3}",
}
_ALL_BYTES = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]) ?(\. ?|$)){4}$"
#: Most groups of digits in a number.
GROUPS = 6
#: What may stand between them.
_BETWEEN = r"(?:[\x20.-]|\) ?| \(|-\()"
#: Characters of a piece of text that can matter for a number.
_PIECE = 24
#: Forms that the model learns; d is any digit, w a word. Cards get a valid check digit.
FORMS = {
    "email": ["w.w [at] w.org", "w(at)w(dot)org", "w [at] w [dot] com", "wé.w@w.de"],
    "ip": ["1d . d . d . 1dd", "1dd. 1d. d. 1d"],
    "card": ["dddddddddddddddd", "dddd dddd dddd dddd", "dddd-dddd-dddd-dddd", "dddd.dddd.dddd.dddd", "dddd dddddd ddddd"],
    "phone": ["(ddd) ddd-dddd", "ddd-ddd-dddd", "ddd ddd dddd", "ddd.ddd.dddd", "ddd ddd-dddd", "1-ddd-ddd-dddd", "+dd ddd ddd dddd",
              "0ddd ddd dddd", "0d dd dd dd dd"],
    "other": ["dddd-dd-dd", "dd.dd.dddd", "dd-dd-dddd", "dddd-dd-dd dd", "dddd-dddd", "dddd dddd", "97d-d-dd-dddddd-d", "97d-dddddddddd",
              "d-dd-dddddd-d", "d-ddd-ddddd-d", "dddddddd", "ddddddddd", "dddddddddd", "ddddddddddd", "ddddddddddddd", "d ddd ddd", "dd ddd ddd",
              "ddd ddd ddd", "d ddd ddd ddd", "d.ddd.ddd", "ddd.ddd.ddd", "dddd dddd dddd", "dd dd dd dd", "d d d d d d", "ddd ddd", "dd.d.dddd dd.d.dddd"],
}
#: Sentences made for each form.
EXAMPLES = 200
TREES = 12
DEPTH = 5
#: Share of the selected held-out candidates of a kind that must be personal data.
PRECISION = 0.98
#: Array elements that one inner fold handles.
_BLOCK = 512
_SPAN = "struct<start: int, kind: int, end: int, value: string>"
_CANDIDATE = "struct<start: int, kind: int, end: int, value: string, before: string, after: string>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def scan(values: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], item: str) -> Column:
    """Goes through an array with a state. `step(state, value)` gives the next state and an array of the
    items to keep. Results are gathered in blocks, since appending to one long array copies it each time."""
    none = F.array().cast(f"array<{item}>")
    done = lambda state: F.struct(state.alias("state"), none.alias("items"))

    def one(sofar: Column, value: Column) -> Column:
        state, kept = step(sofar["state"], value)
        return F.struct(state.alias("state"), F.concat(sofar["items"], kept).alias("items"))

    def blocks(everything: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(everything) / _BLOCK).cast("int"))
        return F.transform(numbers, lambda i: F.slice(everything, i * _BLOCK + 1, F.lit(_BLOCK)))

    each = F.aggregate(
        bound(values, blocks), F.array(done(start)),
        lambda sofar, block: F.concat(sofar, F.array(F.aggregate(block, done(F.element_at(sofar, -1)["state"]), one))),
    )
    return F.flatten(F.transform(each, lambda b: b["items"]))


def matches(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost non-overlapping matches with start and end (exclusive) in code points and the text
    between them."""
    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("gaps"))
    each = bound(parts, lambda p: F.transform(
        p["found"], lambda m, i: F.struct(m.alias("m"), F.get(p["gaps"], i).alias("before"), F.get(p["gaps"], i + 1).alias("after"))))

    def place(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.length(x["before"])
        end = start + F.length(x["m"])
        around = F.right(x["before"], F.lit(1)), F.left(x["after"], F.lit(2))
        return end, F.array(F.struct(start, F.lit(kind), end, x["m"], *around).cast(_CANDIDATE))

    return scan(each, F.lit(0), place, _CANDIDATE)


def number_candidates(text: Column) -> Column:
    """Card and phone candidates: one to six groups of digits from every group on, with a + or bracket
    before them."""
    item = "struct<start: int, value: string>"
    place = lambda at, piece: (at + F.length(piece), F.array(F.struct(at, piece).cast(item)))
    pieces = scan(F.split(text, "(?<![0-9])(?=[0-9])", -1), F.lit(0), place, item)
    short = lambda p: F.when(F.length(p) <= _PIECE, p).otherwise(F.concat(F.left(p, F.lit(_PIECE)), F.lit("|")))

    def from_group(all_pieces: Column, piece: Column, i: Column) -> Column:
        ahead = [F.coalesce(short(F.get(all_pieces, i + k)["value"]), F.lit("")) for k in range(GROUPS + 1)]
        before = F.when(i > 0, F.right(F.get(all_pieces, i - 1)["value"], F.lit(2))).otherwise("")
        around = F.struct(F.concat(*ahead).alias("ahead"), before.alias("before"))

        def spans(near: Column) -> Column:
            lead = F.regexp_extract(near["before"], r"[+(]$", 0)
            context = F.right(F.regexp_replace(near["before"], r"[+(]$", ""), F.lit(1))
            start = piece["start"] - F.length(lead)

            def both_kinds(run: Column) -> Column:
                value, rest = F.concat(lead, run), F.substring(near["ahead"], F.length(run) + 1, F.lit(2))
                kinds = bound(F.length(digits(run)), lambda n: F.concat(
                    F.when(n.between(12, 19), F.array(F.lit(2))).otherwise(F.array().cast("array<int>")),
                    F.when(n.between(7, 15), F.array(F.lit(3))).otherwise(F.array().cast("array<int>"))))
                return F.transform(kinds, lambda kind: F.struct(start, kind, start + F.length(value), value, context, rest).cast(_CANDIDATE))

            runs = [F.regexp_extract(near["ahead"], f"^[0-9]++(?:{_BETWEEN}[0-9]++){{{more}}}", 0) for more in range(GROUPS)]
            return F.flatten(F.transform(F.array(*runs), both_kinds))

        enough = lambda near: digits(F.regexp_extract(near["ahead"], f"^[0-9]++(?:{_BETWEEN}[0-9]++)*+", 0)).rlike("^[0-9]{7}")
        none = F.array().cast(f"array<{_CANDIDATE}>")
        return F.when(piece["value"].rlike("^[0-9]"), bound(around, lambda near: F.when(enough(near), spans(near)).otherwise(none))).otherwise(none)

    return bound(pieces, lambda p: F.flatten(F.transform(p, lambda piece, i: from_group(p, piece, i))))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check digit of a card number: every second digit from the right counts twice, less nine
    when that exceeds nine, and the sum ends in zero."""
    each = F.transform(
        F.split(F.reverse(digits(value)), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(F.filter(each, F.isnotnull), F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(span: Column) -> Column:
    """Whether a span meets the rule of its kind beyond its pattern."""
    count = F.length(digits(span["value"]))
    return (
        F.when(span["kind"] == 0, True)
        .when(span["kind"] == 1, span["value"].rlike(_ALL_BYTES))
        .when(span["kind"] == 2, F.when(count.between(12, 19), passes_luhn(span["value"])).otherwise(False))
        .otherwise(count.between(9, 15))
    )


def strict_spans(text: Column) -> Column:
    """Valid matches of the strict patterns, in text order."""
    found = F.concat(*[matches(text, STRICT[kind], i) for i, kind in enumerate(KINDS)])
    spans = F.transform(F.filter(found, is_valid), lambda c: F.struct(*[c[n].alias(n) for n in ("start", "kind", "end", "value")]))
    return F.when(text.rlike("[0-9@]"), F.array_sort(spans)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def candidates(text: Column) -> Column:
    """Candidates of all kinds; texts without digit, @ or bracketed `at` have none and are not searched."""
    addresses = [F.filter(matches(text, WIDE[k], i), lambda c: (c["kind"] == 0) | c["value"].rlike(_ALL_BYTES)) for i, k in enumerate(WIDE)]
    found = F.concat(*addresses, number_candidates(text))
    return F.when(text.rlike(r"[0-9@]|[\[(]at[\])]"), found).otherwise(F.array().cast(f"array<{_CANDIDATE}>"))


def features(span: Column) -> Column:
    """Format and context of a candidate as an array of numbers."""
    value = span["value"]
    groups = F.split(F.regexp_replace(value, "^[+(]", ""), "[^0-9]+")
    sizes = [F.length(digits(value)), F.size(groups)] + [F.coalesce(F.length(F.get(groups, F.lit(i))), F.lit(0)) for i in range(4)]
    last = F.length(F.element_at(groups, -1))
    marks = [value.rlike(r"^\+"), value.rlike(r"\)"), value.rlike(r"[0-9]\x20"), value.rlike("[0-9]-"), value.rlike(r"[0-9]\."), value.rlike(r"^\+?0"),
             value.rlike("^(19|20)[0-9]{2}([^0-9]|$)")]
    joined = [span["before"].rlike(r"[\p{L}\p{N}_=#/.,+(-]"), span["after"].rlike(r"^([\p{L}\p{N}_=#/]|[.,:-][0-9])")]
    checked = F.when(span["kind"] == 2, passes_luhn(value)).otherwise(False)
    kinds = [span["kind"] == i for i in range(len(KINDS))]
    return F.array(*[F.coalesce(x.cast("double"), F.lit(0.0)) for x in [*sizes, last, *marks, *joined, checked, *kinds]])


def _tree(node, values: str) -> str:
    """A fitted regression tree as nested SQL conditions on the array `values`."""
    if node.subtreeDepth() == 0:
        return f"{node.prediction()!r}D"
    split = node.split()
    return (f"IF({values}[{split.featureIndex()}] <= {split.threshold()!r}D, "
            f"{_tree(node.leftChild(), values)}, {_tree(node.rightChild(), values)})")


class SpanModel:
    """Boosted trees and the least score per kind; without trees no candidate is selected."""

    def __init__(self, trees=(), weights=(), thresholds=None):
        self.trees, self.weights, self.thresholds = trees, weights, thresholds or [2.0] * len(KINDS)

    def score(self, values: str) -> str:
        """SQL of the score for the features in the array `values`."""
        margin = " + ".join(f"{w!r}D * {_tree(t, values)}" for t, w in zip(self.trees, self.weights, strict=True))
        return f"1 / (1 + exp(-2 * ({margin})))"

    def chosen(self, found: str) -> Column:
        """Candidates in the array column `found`, each with its `features`, that reach the least score."""
        scored = f"transform({found}, c -> struct(c.start, c.kind, c.end, c.value, {self.score('c.features')} AS score))"
        return F.expr(f"filter({scored}, c -> c.score >= array({', '.join(f'{t!r}D' for t in self.thresholds)})[c.kind])")


def example_texts(spark: SparkSession) -> DataFrame:
    """Made sentences with two written forms side by side, and the values in them that are personal
    data. Every fourth sentence has its values inside longer words, where they are not."""
    forms = [(kind, form) for kind, own in FORMS.items() for form in own]
    known = F.array(*[F.struct(F.lit(k).alias("kind"), F.lit(f).alias("form")) for k, f in forms])
    pick = lambda salt, most: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(most)).cast("int")

    def filled(form: Column, salt: int) -> Column:
        draw = lambda i, most: F.pmod(F.xxhash64("id", F.lit(salt), i), F.lit(most)).cast("int")
        word = lambda i: F.element_at(F.array(*map(F.lit, ["anna", "shop", "mail", "lee", "north"])), draw(i, 5) + 1)
        one = lambda c, i: F.when(c == "d", draw(i, 10).cast("string")).when(c == "w", word(i)).otherwise(c)
        text = F.array_join(F.transform(F.split(form["form"], ""), one), "")
        ends = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(F.left(text, F.length(text) - 1), d.cast("string")))
        return F.when(form["kind"] == "card", F.get(F.filter(ends, passes_luhn), F.lit(0))).otherwise(text)

    rows = spark.range(0, EXAMPLES * len(forms), 1, 8)
    rows = rows.select("id", F.get(known, F.pmod("id", F.lit(len(forms))).cast("int")).alias("a"), F.get(known, pick(1, len(forms))).alias("b"))
    rows = rows.select("id", "a", "b", filled(F.col("a"), 2).alias("x"), filled(F.col("b"), 3).alias("y"), (pick(4, 4) == 0).alias("inside"))
    # A letter before a mail address is part of it.
    joint = lambda form: F.when(form["kind"] == "email", "#").otherwise(F.get(F.array(*map(F.lit, ["id=", "k", "#", "/"])), pick(5, 4)))
    glue = lambda form: F.when(F.col("inside"), joint(form)).otherwise("")
    between = F.get(F.array(*map(F.lit, [" ", " ", ", ", " or "])), pick(6, 4))
    real = F.filter(F.array("a", "b"), lambda f: f["kind"] != "other")
    values = F.zip_with(F.array("a", "b"), F.array("x", "y"), lambda f, v: F.struct(f["kind"].alias("kind"), v.alias("value")))
    truth = F.when(F.col("inside") | (F.size(real) == 0), F.array().cast("array<struct<kind: string, value: string>>")).otherwise(values)
    return rows.select("id", F.concat(F.lit("see "), glue(F.col("a")), "x", between, glue(F.col("b")), "y", F.lit(" now")).alias("text"), truth.alias("truth"))


def fit_spans(spark: SparkSession) -> SpanModel:
    """Train on the candidates of made sentences and calibrate on a third of the sentences. The driver
    receives label counts of at most 1,000 score steps per kind."""
    spans = example_texts(spark).select("id", "truth", F.explode(candidates(F.col("text"))).alias("span"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("span.kind") + 1)
    label = F.exists("truth", lambda t: (t["kind"] == kind) & (t["value"] == F.col("span.value"))).cast("double")
    held = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(3)) == 0
    labelled = saved(spans.select(label.alias("label"), F.col("span.kind").alias("kind"), held.alias("held"), features(F.col("span")).alias("f")).coalesce(4))
    rows = labelled.where("NOT held").select("label", array_to_vector("f").alias("features"))
    fitted = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=3).fit(rows)
    model = SpanModel([t._java_obj.rootNode() for t in fitted.trees], list(fitted.treeWeights))
    step = F.floor(F.expr(model.score("f")) * 1000).alias("step")
    steps = labelled.where("held").groupBy("kind", step).agg(F.sum("label").alias("good"), F.count("label").alias("all")).collect()
    for number in range(len(KINDS)):
        good = total = 0
        for row in sorted((r for r in steps if r["kind"] == number), key=lambda r: -r["step"]):
            good, total = good + row["good"], total + row["all"]
            if row["step"] >= 500 and good >= PRECISION * total:
                model.thresholds[number] = row["step"] / 1000
    return model


def added_to(strict: Column, chosen: Column) -> Column:
    """Strict spans and those chosen ones that overlap none of them. Of chosen spans that overlap each
    other, the first in the text stays, and of those with one start the best."""
    item = "struct<start: int, order: double, end: int, kind: int, value: string>"
    of = lambda span, order: F.struct(span["start"], order, span["end"], span["kind"], span["value"]).cast(item)
    both = F.array_sort(F.concat(F.transform(strict, lambda s: of(s, F.lit(-2.0))), F.transform(chosen, lambda c: of(c, -c["score"]))))
    kept_if = lambda condition, c: F.when(condition, F.array(c)).otherwise(F.array().cast(f"array<{item}>"))
    fixed = lambda c: c["order"] == -2.0

    def before_strict(following: Column, c: Column) -> tuple[Column, Column]:
        return F.when(fixed(c), c["start"]).otherwise(following), kept_if(fixed(c) | (c["end"] <= following), c)

    def after_others(end: Column, c: Column) -> tuple[Column, Column]:
        stays = fixed(c) | (c["start"] >= end)
        return F.when(stays, F.greatest(end, c["end"])).otherwise(end), kept_if(stays, c)

    clear = F.reverse(scan(F.reverse(both), F.lit(2**31 - 1), before_strict, item))
    spans = F.transform(scan(clear, F.lit(0), after_others, item), lambda c: F.struct(*[c[n].alias(n) for n in ("start", "kind", "end", "value")]))
    return F.array_sort(spans)


def with_spans(docs: DataFrame, model: SpanModel, text: str = "text") -> DataFrame:
    """`docs` as a struct `row`, its text (null: empty), the spans of the `strict` patterns, and all
    `spans`: strict ones and those that the model adds."""
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.withColumn("strict", strict_spans(F.col("text")))
    if not model.trees:
        return rows.withColumn("spans", F.col("strict"))
    found = F.transform(candidates(F.col("text")), lambda c: F.struct(*[c[n].alias(n) for n in ("start", "kind", "end", "value")], features(c).alias("features")))
    rows = rows.withColumn("found", found).withColumn("chosen", model.chosen("found"))
    spans = F.when(F.size("chosen") > 0, added_to(F.col("strict"), F.col("chosen"))).otherwise(F.col("strict"))
    return rows.select("row", "text", "strict", spans.alias("spans"))


def written(spans: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans leave no
    character of any of them."""
    size = 1000
    tags = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS])
    item = "struct<from: int, to: int, tag: string>"

    def gap(until: Column, s: Column) -> tuple[Column, Column]:
        return F.greatest(until, s["end"]), F.array(F.struct(until, F.greatest(until, s["start"]), F.element_at(tags, s["kind"] + 1)).cast(item))

    end = F.struct(F.length(text), F.lit(0), F.length(text), F.lit("")).cast(_SPAN)
    gaps = scan(F.concat(spans, F.array(end)), F.lit(0), gap, item)

    def part(chunks: Column, g: Column) -> Column:
        """Characters of a gap, taken from chunks of the text so that none is searched from its beginning."""
        first, last = F.floor(g["from"] / size).cast("int"), F.floor(g["to"] / size).cast("int")
        chunk = lambda i: F.coalesce(F.get(chunks, i), F.lit(""))
        within = F.substring(chunk(first), g["from"] % size + 1, g["to"] - g["from"])
        middle = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
        across = F.concat(F.substring(chunk(first), g["from"] % size + 1, F.lit(size)), middle, F.left(chunk(last), g["to"] % size))
        return F.when(first == last, within).otherwise(across)

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{size}}}"), F.lit(0))
    tag = lambda g, i, n: F.when(i < n - 1, g["tag"]).otherwise("")
    parts = bound(F.struct(chunks.alias("chunks"), gaps.alias("gaps")), lambda x: F.transform(
        x["gaps"], lambda g, i: F.concat(part(x["chunks"], g), tag(g, i, F.size(x["gaps"])))))
    return F.array_join(parts, "")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts per kind and digest of the strict patterns' spans,
    and all spans, those that the model adds included."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_spans(documents, fit_spans(spark))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [
        F.size(F.filter(kinds, F.lit(i).__eq__)).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)
    ]
    digest = F.sha2(written(F.col("strict")), 256).alias("base_sha256")
    return found.select("row.doc_id", *counts, digest, written(F.col("spans")).alias("spans"))


def redact_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`docs` with personal data in `text` replaced by its kind and `n_chars` brought up to date.
    Documents without personal data are unchanged; a null text stays null."""
    found = with_spans(docs, fit_spans(spark))
    changed = F.size("spans") > 0
    new = F.when(changed, redacted(F.col("text"), F.col("spans"))).otherwise(F.col("row.text"))
    found = found.select(F.col("row"), changed.alias("changed"), new.alias("new"))
    own = {"text": F.col("new"), "n_chars": F.when(F.col("changed"), F.length("new")).otherwise(F.col("row.n_chars"))}
    return found.select(*[own.get(c, F.col(f"row.`{c}`")).cast(docs.schema[c].dataType).alias(c) for c in docs.columns])
