"""Find personal data: e-mail and IP addresses, payment cards and phone numbers.

Strict patterns give spans that always count.  Generous patterns propose more, for instance spelled-out addresses or
national phone numbers; boosted trees judge those by their format and the text around them, against a threshold set on
held-out examples.  Everything runs inside the row of the document as Spark expressions.
"""

from __future__ import annotations

import random
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketplane.llm.trees import Split, parse_trees, tree_value

KINDS = ("email", "ip", "card", "phone")

# A run of name characters or digits is tried only from its start or from where the last match ended, and repeated
# groups don't give back what they took.  Neither changes a match; both keep long runs linear.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?=[0-9])(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENEROUS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]\x20?(?:at|AT)\x20?[\])]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(]\x20?(?:dot|DOT)\x20?[\])])\x20?[A-Za-z0-9-]{1,63}){1,4}",
    "ip": r"(?=[0-9A-Fa-f])(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){3,7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?=[0-9])(?<![0-9A-Za-z.-])[0-9]{4}[\x20.-]?[0-9]{4,6}[\x20.-]?[0-9]{4,5}(?:[\x20.-]?[0-9]{1,4})?(?![0-9A-Za-z])",
    "phone": r"(?=[0-9(])(?<![0-9A-Za-z+./-])(?:\([0-9]{2,4}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,4}){2,4}(?![0-9A-Za-z])",
}
# A text without these holds no match; looking for them is much cheaper than trying the patterns everywhere.
NEEDED = {STRICT["email"]: "@", GENEROUS["email"]: r"[\[(]\x20?(?:at|AT)\x20?[\])]", GENEROUS["ip"]: r":[0-9A-Fa-f]{1,4}:", STRICT["phone"]: r"\+[0-9]"}
CONTEXT = 24
# Words before a number that speak for and against personal data.
FOR = r"(?i)(phone|tel|call|mobile|fax|cell|whatsapp|dial|mail|contact|write|reach|card|visa|amex|pay|host|login|address|client)"
AGAINST = r"(?i)(order|invoice|version|isbn|date|serial|part|page|build|score|total|ref|table|figure|since|article|size)"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often it occurs in ``use``."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running_totals(lengths: Column, block: int = 256) -> Column:
    """For each entry of an integer array that isn't empty, the sum up to and including it."""
    total = lambda part: F.aggregate(part, F.lit(0), lambda a, x: a + x)
    starts = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    bases = F.aggregate(
        F.transform(starts, lambda b: total(F.slice(lengths, b * block + 1, F.lit(block)))), F.array(F.lit(0)),
        lambda a, x: F.concat(a, F.array(F.element_at(a, -1) + x)))
    number = lambda i: F.floor(i / block).cast("int")
    return once(bases, lambda known: F.transform(
        lengths, lambda _, i: F.get(known, number(i)) + total(F.slice(lengths, number(i) * block + 1, i % block + 1))))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as ``value``, ``start`` and ``end`` in code points."""
    none = F.array().cast("array<struct<value:string,start:int,end:int>>")

    def placed(values: Column) -> Column:
        # What lies between the matches gives their places.
        steps = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values)), values, lambda g, v: F.length(g) + F.length(v))
        found = once(steps, lambda s: F.zip_with(values, running_totals(s), lambda v, e: F.struct(
            v.alias("value"), (e - F.length(v)).alias("start"), e.alias("end"))))
        return F.when(F.size(values) > 0, found).otherwise(none)

    return F.when(text.rlike(NEEDED.get(pattern, "[0-9]")), once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), placed)).otherwise(none)


def proposals(text: Column, kind: str) -> Column:
    """Spans the kind's generous pattern finds; card numbers must have a right check digit."""
    found = matches(text, GENEROUS[kind])
    return F.filter(found, lambda m: luhn(m["value"])) if kind == "card" else found


def digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def luhn(value: Column) -> Column:
    return F.call_function("luhn_check", digits(value))


def strict_spans(text: Column, kind: str) -> Column:
    """Matches of the kind's strict pattern that pass its check; a failing match is dropped as a whole."""
    count = lambda m: F.length(digits(m["value"]))
    check = {
        "email": lambda m: F.lit(True),
        "ip": lambda m: ~F.exists(F.split(m["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:[0-9]{4,}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])$")),
        "card": lambda m: count(m).between(16, 19) & luhn(m["value"]),
        "phone": lambda m: count(m).between(8, 15),
    }[kind]
    return F.filter(matches(text, STRICT[kind]), check)


def features(text: Column, match: Column, kind: str) -> Column:
    """What the trees see of a proposed span: its format and the text around it."""
    value, number = match["value"], digits(match["value"])
    before = F.substring(text, F.greatest(match["start"] - CONTEXT, F.lit(0)) + 1, F.least(match["start"], F.lit(CONTEXT)))
    after = F.substring(text, match["end"] + 1, F.lit(2))
    yes = lambda c: F.coalesce(c.cast("double"), F.lit(0.0))
    return F.array(
        F.lit(float(KINDS.index(kind))), F.length(number).cast("double"), F.length(value).cast("double"),
        yes(value.contains("(")), yes(value.contains("/")), yes(value.contains(".")), yes(value.contains("-")),
        F.length(F.regexp_replace(value, r"[^\x20./:-]", "")).cast("double"),
        yes(luhn(value)), yes(before.rlike(FOR)), yes(before.rlike(AGAINST)), yes(before.rlike(r"[0-9][\x20.,]*$")),
        yes(after.rlike(r"^[\x20.,]*[0-9%$]")), yes(value.rlike(r"^(?:19|20)[0-9]{2}[./-]|[./-](?:19|20)[0-9]{2}$")),
    )


@dataclass(frozen=True)
class SpanModel:
    trees: tuple[tuple[float, Split | float], ...]
    thresholds: tuple[float, ...]  # by kind

    def score(self, given: Column) -> Column:
        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + F.lit(weight) * tree_value(tree, given)
        return 1 / (1 + F.exp(-2 * margin))


def example_sentences(count: int, seed: int) -> list[tuple[str, str, float]]:
    """Invented sentences with one number or address each: text, kind, and 1 where it is personal data."""
    draw = random.Random(seed)
    d = lambda n: "".join(draw.choice("0123456789") for _ in range(n))

    def luhn_number(n: int) -> str:
        body = "3" + draw.choice("47") + d(n - 3)
        total = sum(sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(body)))
        return body + str(-total % 10)

    amex = lambda: (lambda x: draw.choice([x, f"{x[:4]} {x[4:10]} {x[10:]}"]))(luhn_number(15))
    name = lambda: draw.choice(["ana", "j.doe", "sam_k", "info", "maria.lopez"])
    group = lambda: ":".join(f"{draw.randrange(1, 65535):x}" for _ in range(8))
    phone = lambda: draw.choice([f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)} {d(3)} {d(4)}", f"0{d(2)} {d(3)} {d(2)} {d(2)}", f"{d(3)}.{d(3)}.{d(4)}"])
    day = lambda: f"{draw.randrange(1, 29):02}"
    other = lambda: draw.choice([f"20{d(2)}-{day()}-{day()}", f"{day()}/{day()}/20{d(2)}", f"{d(3)} {d(3)} {d(3)}", f"{d(2)}-{d(3)}-{d(3)}", f"{d(3)}.{d(3)}.{d(3)}", f"{d(3)}-{d(3)}-{d(4)}"])
    lead = ["Call ", "Phone: ", "tel. ", "my mobile is ", "fax ", "Contact me: ", "reach us on "]
    plain = ["", "It said ", "the ", "and then "]
    doubt = ["order ", "Invoice no. ", "version ", "ISBN ", "date: ", "serial ", "part ", "table ", "total "]
    makers = [
        lambda: (draw.choice(lead) + phone(), "phone", 1.0), lambda: (draw.choice(plain) + f"({d(3)}) {d(3)}-{d(4)}", "phone", 1.0),
        lambda: (draw.choice(doubt) + other(), "phone", 0.0), lambda: (draw.choice(plain) + other(), "phone", 0.0),
        lambda: (draw.choice(["pay by card ", "amex ", "card: ", ""]) + amex(), "card", 1.0),
        lambda: (draw.choice([*doubt, *plain]) + draw.choice([d(15), d(14), d(13), f"{d(4)} {d(4)} {d(4)}", d(16)]), "card", 0.0),
        lambda: (draw.choice(["write to ", "mail ", "contact ", ""]) + f"{name()} {draw.choice(['[at]', '(at)'])} example{draw.choice(['.', ' [dot] ', ' (dot) '])}org", "email", 1.0),
        lambda: (draw.choice(["client ", "login from ", "host ", ""]) + group(), "ip", 1.0),
        lambda: (draw.choice(["at ", "since ", "score "]) + f"{d(2)}:{d(2)}:{d(2)}:{d(2)}", "ip", 0.0),
    ]
    return [(text + draw.choice([".", " today.", ", thanks", ""]), kind, label) for text, kind, label in (draw.choice(makers)() for _ in range(count))]


def train_span_model(spark: SparkSession, examples: int = 1500, trees: int = 10, precision: float = 0.99, seed: int = 5) -> SpanModel:
    """Fit the trees on two thirds of the example sentences and set each kind's threshold on the rest.

    The threshold is the lowest score from which on at least ``precision`` of the held-out spans are personal data.
    """
    rows = spark.createDataFrame([(i, *x) for i, x in enumerate(example_sentences(examples, seed))], "i int, text string, kind string, label double")
    seen = None
    for kind in KINDS:
        part = rows.where(F.col("kind") == kind).select(
            "i", "kind", "label", F.explode(F.transform(proposals(F.col("text"), kind), lambda m: features(F.col("text"), m, kind))).alias("x"))
        seen = part if seen is None else seen.union(part)
    seen = seen.coalesce(1).cache()
    fitted = GBTClassifier(featuresCol="features", maxIter=trees, maxDepth=4, stepSize=0.3, seed=seed).fit(
        seen.where("i % 3 > 0").select("label", array_to_vector("x").alias("features")))
    model = SpanModel(tuple(parse_trees(fitted.toDebugString)), ())
    held = seen.where("i % 3 = 0").select("kind", "label", model.score(F.col("x")).alias("score")).collect()
    seen.unpersist()
    thresholds = []
    for kind in KINDS:
        scores = sorted(((r.score, r.label) for r in held if r.kind == kind), reverse=True)
        best, right = 1.0, 0.0
        for n, (score, label) in enumerate(scores, 1):
            right += label
            if right >= precision * n and (n == len(scores) or scores[n][0] < score):
                best = score
        thresholds.append(max(best, 0.5))
    return SpanModel(model.trees, tuple(thresholds))


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with two more columns, ``strict`` and ``spans``: arrays of ``kind`` (place in ``KINDS``), ``start``, ``end``.

    ``spans`` has the strict spans and the accepted proposals that overlap none of them, by kind and start; positions are
    code points.  A null or empty text has none.  Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    place = lambda kind: lambda m: F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["start"].alias("start"), m["end"].alias("end"))
    strict = F.concat(*[F.transform(strict_spans(text, k), place(k)) for k in KINDS])
    found = docs.withColumn("strict", strict)
    clear = lambda m: ~F.exists("strict", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))
    likely = lambda kind: lambda m: model.score(features(text, m, kind)) >= model.thresholds[KINDS.index(kind)]
    proposed = F.concat(*[F.transform(F.filter(F.filter(proposals(text, k), clear), likely(k)), place(k)) for k in KINDS])
    return found.withColumn("spans", F.array_sort(F.concat("strict", proposed)))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one, named for the first."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    start = F.struct(F.array().cast("array<string>").alias("parts"), F.lit(0).alias("at"))
    pieces = F.aggregate(
        ordered, start,
        lambda a, s: F.struct(
            F.when(s["start"] < a["at"], a["parts"]).otherwise(
                F.concat(a["parts"], F.array(F.substring(text, a["at"] + 1, s["start"] - a["at"]), F.get(names, s["kind"])))).alias("parts"),
            F.greatest(a["at"], s["end"]).alias("at")),
        lambda a: F.concat(F.array_join(a["parts"], ""), F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, pieces).otherwise(text)
