"""Personal data: emails, IP addresses, payment cards and phone numbers.

Exact patterns with their checks find the plain cases.  Generators with high
recall propose further, overlapping spans, such as a card next to another
number.  Those that pass the check of their kind are judged by boosted trees, by
format and context; a threshold calibrated on held-out spans of the same sort
selects those to redact.  The trees become a column
expression, so whole texts are searched, scored and redacted without leaving
the query plan or shuffling a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, functions as F

from dimloom.llm.tables import checkpointed

KINDS = ("email", "ip", "card", "phone")
#: Exact patterns.  They start where a run of their characters or the last match ends, so long runs are read once.
_EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Generators of further spans.
_PROPOSED = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[\[(](?:at|AT)[\])]\x20?[A-Za-z0-9-]{1,63}+(?:(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)[A-Za-z0-9-]{1,63}+)++",
    "ip": r"(?<![0-9.])[0-9]{1,3}+(?:\.[0-9]{1,3}+){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4,7}(?![0-9])",
    "phone": r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-]{1,2}[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9A-Za-z])",
}
#: Numbers of every other sort; the short ones are easy counter-examples for the trees.
_NUMBERS = r"(?<![0-9A-Za-z])[0-9]++(?:[.,:/-][0-9]++)*+"
#: What introduces a phone number that has no country code; without it years, table columns and ISBNs look the same.
_CONTEXT = r"(?i)(?<![a-z])(?:contact|(?:tele|cell)?phone|tel|call|mobile|cell|fax)(?:\W{1,2}(?:number|no|us|me|at|on|is)){0,2}\W{0,3}$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """The checksum of card numbers."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & passes_luhn(_digits(value))
    return F.length(_digits(value)).between(8, 15) if kind == "phone" else F.lit(True)


_SPANS = "array<struct<kind:int,start:int,end:int,value:string>>"


def _found(text: Column, kind: int, pattern: str, hint: Column) -> Column:
    """Kind, start, end and value of all matches, in code points; the gaps between the matches give their places.

    Only texts with ``hint``, which is cheap to tell, can have a match.
    """
    def place(s: Column, part: Column) -> Column:
        start = s["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(s["spans"], span).alias("spans"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.filter(F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), lambda p: p["value"].isNotNull())
    none = F.array().cast(_SPANS)

    def run(s: Column, some: Column) -> Column:
        # Appending copies a list, so a long one is made of about as many short ones as these have spans.
        placed = F.aggregate(some, F.struct(s["at"].alias("at"), none.alias("spans")), place)
        return F.struct(placed["at"].alias("at"), F.array_append(s["spans"], placed["spans"]).alias("spans"))

    def spans(parts: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(parts) + 1)).cast("int")
        runs = F.transform(F.sequence(F.lit(0), length), lambda i: F.slice(parts, i * length + 1, length))
        return F.aggregate(runs, F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("spans")), run, lambda s: F.flatten(s["spans"]))

    # Inside a transform the matches have a name, so the text is searched once.
    return F.when(hint, F.transform(F.array(parts), spans)[0]).otherwise(none)


def exact_spans(text: Column, digit: Column) -> Column:
    """Spans of the exact patterns that pass their checks, by kind and start; ``digit`` tells whether the text has one."""
    def of(number: int, kind: str) -> Column:
        return F.filter(_found(text, number, _EXACT[kind], text.contains("@") if kind == "email" else digit), lambda s: _valid(kind, s["value"]))
    return F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)])


def _proposed_spans(text: Column, digit: Column, exact: Column) -> Column:
    """Spans of the generators that pass the check of their kind and touch no exact one."""
    written_out = F.array_contains(F.array(*[text.contains(x) for x in ("[at]", "(at)", "[AT]", "(AT)")]), True)

    def of(number: int, kind: str) -> Column:
        return F.filter(_found(text, number, _PROPOSED[kind], written_out if kind == "email" else digit), lambda s: _valid(kind, s["value"]) & ~_covered(s, exact))
    return F.concat(*[of(number, kind) for number, kind in enumerate(KINDS)])


def _covered(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


#: Format and context of a span, as numbers.
FEATURES = ("digits", "length", "separators", "dots", "letters", "at", "plus", "bracket", "luhn", "longest_group", "context")


def _introduced(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(F.lit(1), span["start"] - 19), F.least(span["start"], F.lit(20))).rlike(_CONTEXT)


def _features(value: Column, introduced: Column) -> Column:
    digits = _digits(value)
    values = (F.length(digits), F.length(value), F.length(F.regexp_replace(value, r"[^\x20.,:/()-]", "")), F.length(F.regexp_replace(value, "[^.]", "")),
              F.length(F.regexp_replace(value, "[^A-Za-z]", "")), value.rlike(r"@|[\[(](?:at|AT)[\])]").cast("int"), value.startswith("+").cast("int"), value.contains("(").cast("int"),
              (F.length(digits).between(13, 19) & passes_luhn(digits)).cast("int"), F.array_max(F.transform(F.split(value, "[^0-9]+"), lambda x: F.length(x))),
              introduced.cast("int"))
    return F.array(*[v.cast("double") for v in values])


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as nested (feature, threshold, left, right) with numbers as leaves; spans that score ``threshold`` are selected."""

    trees: tuple = ()
    threshold: float = 1.0

    def score(self, features: Column) -> Column:
        def column(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, limit, left, right = node
            return F.when(F.element_at(features, feature + 1) <= limit, column(left)).otherwise(column(right))
        total = sum((column(tree) for tree in self.trees), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * total))


def _tree(node, weight: float):
    """A tree of the fitted ensemble as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction() * weight)
    split = node.split()
    return int(split.featureIndex()), float(split.threshold()), _tree(node.leftChild(), weight), _tree(node.rightChild(), weight)


def fit_spans(docs: DataFrame, precision: float = 0.98) -> SpanModel:
    """Learn from the exact spans, the generators' proposals and other numbers what personal data look like.

    A proposed phone number is an example when it has a country code or a word
    introduces it, and else a counter-example.  Exact phone numbers without
    their country code or its sign serve as both, with and without such a word, so the trees
    know the difference where few are proposed.

    The spans of all documents count.  Those that look the same to the trees
    become one row with their number as its weight, so what is learned from
    grows with the forms that personal data take, not with the documents.  A
    third of the spans, told by a hash, sets the threshold, short numbers aside:
    the lowest at which ``precision`` of the selected ones are examples.
    Without examples of both sorts nothing is selected.
    """
    telling = docs.select("text", F.xxhash64("doc_id", "text").alias("document")).filter(F.col("text").rlike("[0-9@]"))
    text, phone = F.col("text"), KINDS.index("phone")

    def example(label: Column, value: Column, introduced: Column, easy: bool = False) -> Column:
        return F.struct(label.cast("double").alias("label"), F.lit(easy).alias("easy"), _features(value, introduced).alias("values"))

    def proposed(s: Column) -> Column:
        return example((s["kind"] != phone) | s["value"].startswith("+") | _introduced(text, s), s["value"], _introduced(text, s))

    def without_country(s: Column) -> Column:
        bare = [F.regexp_replace(s["value"], sign, "") for sign in (r"^\+[0-9]{1,3}[\x20.-]*", r"^\+")]
        return F.array(*[example(F.lit(known), value, F.lit(known)) for value in bare for known in (True, False)])

    found = (telling.withColumn("exact", exact_spans(text, F.lit(True))).withColumn("proposed", _proposed_spans(text, F.lit(True), F.col("exact")))
             .withColumn("numbers", F.filter(_found(text, 0, _NUMBERS, F.lit(True)), lambda s: (F.length(_digits(s["value"])) < 8) & ~_covered(s, F.col("exact")) & ~_covered(s, F.col("proposed")))))
    examples = F.concat(F.transform("exact", lambda s: example(F.lit(True), s["value"], _introduced(text, s))), F.transform("proposed", proposed),
                        F.flatten(F.transform(F.filter("exact", lambda s: s["kind"] == phone), without_country)),
                        F.transform("numbers", lambda s: example(F.lit(False), s["value"], _introduced(text, s), easy=True)))
    spans = found.select("document", F.posexplode(examples).alias("place", "example")).select((F.xxhash64("document", "place") % 3 == 0).alias("held_out"), "example.*")
    forms = spans.groupBy("held_out", "label", "easy", "values").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    forms = checkpointed(forms.withColumn("features", array_to_vector("values")).orderBy("held_out", "label", "easy", "values"))
    training = forms.filter("not held_out")
    if training.select("label").distinct().count() < 2:
        return SpanModel()
    fitted = GBTClassifier(maxIter=8, maxDepth=3, stepSize=0.4, seed=1, checkpointInterval=-1, weightCol="weight").fit(training)
    java = fitted._java_obj
    model = SpanModel(tuple(_tree(tree.rootNode(), weight) for tree, weight in zip(java.trees(), java.treeWeights(), strict=True)))
    # The trees' few leaves allow few scores.
    scores = (forms.filter("held_out and not easy").groupBy(model.score(F.col("values")).alias("score"))
              .agg(F.sum("weight").alias("spans"), F.sum(F.col("weight") * F.col("label")).alias("right")).collect())
    threshold, count, right = 1.0, 0.0, 0.0
    for row in sorted(scores, reverse=True):
        count, right = count + row.spans, right + row.right
        if right >= precision * count:
            threshold = row.score
    return SpanModel(model.trees, max(0.5, threshold))


def find_personal_data(docs: DataFrame, model: SpanModel, base: str = "base", spans: str = "spans") -> DataFrame:
    """``docs`` with the columns ``base`` (the exact spans) and ``spans`` (with those that the model adds), by kind and start.

    Kinds are places in ``KINDS``; ends are exclusive.  Null texts count as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digit = F.col(f"{spans} digit")
    exact = docs.withColumn(digit_name := f"{spans} digit", text.rlike("[0-9]")).withColumn(base, exact_spans(text, digit))
    if not model.trees:
        return exact.withColumn(spans, F.col(base)).drop(digit_name)
    added = F.filter(_proposed_spans(text, digit, F.col(base)), lambda s: model.score(_features(s["value"], _introduced(text, s))) >= model.threshold)
    return exact.withColumn(spans, F.array_sort(F.concat(base, added))).drop(digit_name)


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; overlapping spans become one."""
    base, spans = "exact spans", "all spans"
    found = find_personal_data(docs, model, base, spans)
    kinds = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def replace(s: Column, span: Column) -> Column:
        new = F.array(F.substring(F.col("text"), s["at"] + 1, span["start"] - s["at"]), F.element_at(kinds, span["kind"] + 1))
        return F.struct(F.greatest(s["at"], span["end"]).alias("at"), F.when(span["start"] >= s["at"], F.concat(s["parts"], new)).otherwise(s["parts"]).alias("parts"))

    by_start = F.array_sort(F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    redacted = F.aggregate(by_start, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")), replace,
                           lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size(F.col(spans)) > 0, redacted).otherwise(F.col("text"))).select(*docs.columns)
