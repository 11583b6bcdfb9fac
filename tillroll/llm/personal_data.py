"""Personal data found in texts, and texts with it redacted.

Exact rules find e-mail addresses, IP addresses, payment cards and phone numbers. Beyond them,
generators with high recall propose overlapping spans that merely look like one of these. Boosted
trees score each proposal by its format and surroundings. They learn what the rules miss: confirmed
spans, rewritten in forms that no rule matches, against numbers that nothing marks as personal.
Proposals above a threshold, calibrated for precision, are added.

All steps are column expressions on the document's own row: nothing is shuffled or sent to Python,
and the trained trees become such an expression too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.shared import keep

KINDS = ("email", "ip", "card", "phone", "other")
#: The lookbehinds start a match only where the leftmost one can start, which keeps the search
#: linear in long runs of letters or digits. Possessive quantifiers need no stack for long matches.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals: grouped numbers, plain numbers, and addresses with a spelt-out or spaced sign.
PROPOSALS = (
    r"(?<![0-9A-Za-z])[+(]?[0-9][0-9().\x20-]{5,28}[0-9](?![0-9A-Za-z])",
    r"(?<![0-9A-Za-z.])[0-9]{7,19}(?![0-9A-Za-z])",
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}(?:@|\x20@\x20|\x20?(?:\(at\)|\[at\])\x20?)[A-Za-z0-9-]{1,63}(?:(?:\.|\x20\.\x20|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,63}){1,8}",
)
#: Forms that the rules miss, as pairs of a pattern and its replacement, applied in turn to a
#: confirmed span of the kind.
REWRITES = {
    "email": (
        (("@", " (at) "), (r"\.", " (dot) ")), (("@", "(at)"), (r"\.", "(dot)")), (("@", " [at] "), (r"\.", " [dot] ")),
        (("@", " (at) "),), (("@", " @ "), (r"\.", " . ")),
    ),
    "phone": (((r"^\+", ""),), ((r"^\+[0-9]{1,3}[\x20.-]+", ""),), ((r"^\+[0-9]{1,3}[\x20.-]+", ""), (r"[^0-9]+", "-"), ("^-", ""))),
}
#: Words before a span that speak for personal data.
CUES = r"(?i)(?:phone|tel|call|fax|mobile|mail|contact|card|visa|account|ssn|address|ip)[^\n]{0,12}$"
PRECISION = 0.98
CONTEXT = 24


def spans(text: Column, pattern: str) -> Column:
    """All matches as structs of start, end (code points, end exclusive) and value."""
    pieces, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.lit(0).cast("int"), F.array().cast("array<struct<start:int,end:int,value:string>>")
    walk = F.aggregate(
        F.arrays_zip(pieces.alias("piece"), found.alias("value")),
        F.struct(empty[0].alias("at"), empty[1].alias("list")),
        lambda acc, x: F.when(x["value"].isNull(), acc).otherwise(
            F.struct(
                (acc["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("at"),
                F.concat(acc["list"], F.array(F.struct(
                    (acc["at"] + F.length(x["piece"])).alias("start"),
                    (acc["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("end"),
                    x["value"].alias("value"),
                ))).alias("list"),
            )
        ),
        lambda acc: acc["list"],
    )
    return F.when(text.rlike(pattern), walk).otherwise(empty[1])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    digits = F.reverse(_digits(value))
    worth = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: (lambda d: F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d))(digits.substr(i, F.lit(1)).cast("int")),
    )
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$")
    count = F.length(_digits(value))
    if kind == "card":
        return F.when(count.between(14, 19), _luhn(value)).otherwise(False)
    if kind == "phone":
        return count.between(10, 15)
    return F.lit(True)


def _before(text: Column, span: Column) -> Column:
    return F.substring(text, F.greatest(span["start"] - CONTEXT + 1, F.lit(1)), F.least(span["start"], F.lit(CONTEXT)))


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Format of a proposed span and of what stands around it, as numbers."""
    value = span["value"]
    before = _before(text, span)
    count = lambda pattern: F.length(value) - F.length(F.regexp_replace(value, pattern, ""))
    facts = {
        "length": F.length(value), "digits": count("[0-9]"), "letters": count("[A-Za-z]"), "blanks": count(" "),
        "dots": count("[.]"), "hyphens": count("-"), "brackets": count(r"[()\[\]]"), "at": count("@"),
        "plus": value.startswith("+").cast("int"), "first": F.regexp_extract(value, "[0-9]", 0),
        "cue": before.rlike(CUES).cast("int"), "digit_before": before.rlike(r"[0-9][^A-Za-z]*$").cast("int"),
    }
    return {name: F.coalesce(fact.try_cast("double"), F.lit(-1.0)) for name, fact in facts.items()}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _tree(node, features: list[Column]) -> Column:
    """One trained regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(features[split.featureIndex()] <= float(split.threshold()), _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class Detector:
    """Trained trees with their threshold; ``score`` is the margin for a span to be added."""

    def __init__(self, trees: list, weights: list[float], threshold: float):
        self.trees, self.weights, self.threshold = trees, weights, threshold

    def score(self, text: Column, span: Column) -> Column:
        features = list(_features(text, span).values())
        return reduce(lambda a, b: a + b, (_tree(t, features) * w for t, w in zip(self.trees, self.weights)), F.lit(0.0))


def _with_spans(docs: DataFrame) -> DataFrame:
    """Add ``base`` (confirmed spans with their kind's rank) and ``proposed`` spans to ``body``."""
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        good = F.filter(spans(F.col("body"), pattern), lambda s: _valid(kind, s["value"]))
        docs = docs.withColumn(f"_{kind}", F.transform(good, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"))))
    return (
        docs.withColumn("base", F.array_sort(F.concat(*(f"_{k}" for k in PATTERNS)))).drop(*(f"_{k}" for k in PATTERNS))
        .withColumn("proposed", F.concat(*(spans(F.col("body"), p) for p in PROPOSALS)))
    )


def _rewritten(kind: str, value: Column) -> Column:
    """``value`` in one of its kind's rewritings, picked by its hash."""
    forms = [reduce(lambda v, step: F.regexp_replace(v, *step), steps, value) for steps in REWRITES[kind]]
    return F.element_at(F.array(*forms), (F.pmod(F.xxhash64(value), F.lit(len(forms))) + 1).cast("int"))


def _examples(docs: DataFrame) -> DataFrame:
    """Labelled values with what stands before them, from rows of ``_with_spans``.

    Positive are confirmed spans in a form that the rules miss; negative are proposed numbers that no
    rule confirms and no word before them speaks for. What may be either is left out.
    """
    text = F.col("body")
    example = lambda s, value, label: F.struct(_before(text, s).alias("before"), value.alias("value"), F.lit(label).alias("label"))
    found = []
    for rank, kind in enumerate(PATTERNS):
        if kind in REWRITES:
            value = lambda s: F.substring(text, s["start"] + 1, s["end"] - s["start"])
            own = F.filter("base", lambda s: s["rank"] == rank)
            found.append(F.transform(own, lambda s: example(s, _rewritten(kind, value(s)), 1.0)))
    numbers = F.filter("proposed", lambda s: ~s["value"].rlike("[A-Za-z@]") & ~_overlaps(s, F.col("base")) & ~_before(text, s).rlike(CUES))
    found.append(F.transform(numbers, lambda s: example(s, s["value"], 0.0)))
    return docs.select(F.explode(F.concat(*found)).alias("example")).select("example.*")


def train_detector(docs: DataFrame, text_col: str = "text", precision: float = PRECISION) -> Detector:
    """Fit the trees on all examples of what the rules miss and of other numbers.

    Examples with equal features count as one with their number as its weight, so the table to learn
    from grows with the variety of formats only. A quarter of the values is held out to find the lowest threshold with at least ``precision``. Without
    both kinds of examples nothing can be learned, and no span is ever added.
    """
    rows = _with_spans(docs.select(F.col(text_col).alias("body")).where(F.col(text_col).rlike("[0-9@]|at[)\\]]")))
    rows = _examples(rows).select(F.concat("before", "value").alias("body"), F.length("before").alias("start"), "label")
    whole = F.filter(F.concat(*(spans(F.col("body"), p) for p in PROPOSALS)), lambda s: (s["start"] == F.col("start")) & (s["end"] == F.length("body")))
    rows = rows.withColumn("span", F.get(whole, F.lit(0))).where("span IS NOT NULL")
    features = _features(F.col("body"), F.col("span"))
    names = list(features)
    rows = rows.select(
        *(f.alias(n) for n, f in features.items()), "label",
        (F.pmod(F.xxhash64("span.value"), F.lit(4)) == 0).alias("calibrates"),
    )
    rows = keep(rows.groupBy(*rows.columns).agg(F.count("*").alias("examples")), "proposals")
    table = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    learns = table.where("not calibrates")
    if learns.select("label").distinct().count() < 2:
        return Detector([], [], float("inf"))
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=1, weightCol="examples").fit(learns)
    trees = [t._call_java("rootNode") for t in model.trees]
    margin = F.round(vector_to_array("rawPrediction")[1], 2)
    steps = model.transform(table.where("calibrates")).groupBy(margin.alias("margin")).agg(F.sum(F.col("label") * F.col("examples")).alias("right"), F.sum("examples").alias("n"))
    right = n = 0
    threshold = float("inf")
    for row in steps.orderBy(F.desc("margin")).collect():  # margins have two decimals: a few hundred rows
        right, n = right + row["right"], n + row["n"]
        if right >= precision * n:
            threshold = row["margin"]
    return Detector(trees, list(model.treeWeights), threshold)


def _detect(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``base`` and ``spans`` (base ones and those the trees add) to rows with ``body``."""
    docs = _with_spans(docs)
    added = F.filter("proposed", lambda s: ~_overlaps(s, F.col("base")) & (F.round(detector.score(F.col("body"), s), 2) >= detector.threshold))
    if detector.threshold == float("inf"):
        added = F.filter("proposed", lambda s: F.lit(False))
    added = F.transform(added, lambda s: F.struct(s["start"].alias("start"), F.lit(len(KINDS) - 1).alias("rank"), s["end"].alias("end")))
    return docs.withColumn("spans", F.array_sort(F.concat("base", F.array_distinct(added)))).drop("proposed")


def _listed(found: Column) -> Column:
    name = lambda rank: F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", name(s["rank"]), s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame, detector: Detector, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data in every text, one row per input row.

    Returns id_col, n_email, n_ip, n_card and n_phone (confirmed by the rules), base_sha256 (of their
    list) and spans, a list of kind:start:end in code points, sorted by start and kind; the kind
    ``other`` marks spans that the trees added. A null text counts as empty. Repeated rows and null
    ids are kept; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("body"))
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return _detect(rows, detector).select(
        F.col("id").alias(id_col), *(count(i).alias(f"n_{k}") for i, k in enumerate(PATTERNS)),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, detector: Detector, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in square brackets.

    Overlapping spans are replaced once, by the kind of the first. Null texts stay null and all
    other columns stay as they are.
    """
    columns = docs.columns
    whole = F.struct(*(F.col(f"`{c}`") for c in columns)).alias("row")
    rows = _detect(docs.select(whole, F.col(text_col).alias("body")), detector)
    name = lambda rank: F.element_at(F.array(*map(F.lit, KINDS)), rank + 1)
    body = F.col("body")
    clean = F.aggregate(
        "spans", F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.when(s["start"] < acc["at"], F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))).otherwise(
            F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(
                F.substring(body, acc["at"] + 1, s["start"] - acc["at"]), F.concat(F.lit("["), F.upper(name(s["rank"])), F.lit("]"))
            )).alias("parts"))
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(body, acc["at"] + 1, F.length(body))),
    )
    text = F.when(F.size("spans") > 0, clean).otherwise(body)
    return rows.select(*(text.alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns))
