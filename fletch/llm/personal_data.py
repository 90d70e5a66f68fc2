"""Find and mask personal data, with Spark expressions only.

Exact patterns find e-mail addresses, IP addresses, payment cards and phone
numbers; what they find and their checks confirm always counts. Looser
generators propose further spans, which may overlap: numbers without a country
code, addresses spelled out, other separators. Boosted trees score each
proposal by its form and by the words around it, and a threshold for each kind
decides. It is set on forms and surroundings that the trees have not seen, where
nine in ten or more accepted examples are right.

The trees are small, so they are compiled to an expression and run inside the
scan of the texts: nothing is shuffled.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fletch.llm.frames import documents
from fletch.session import materialize

KINDS = ("email", "ip", "card", "phone")

# A match starts at the start of a run of its characters or right after the
# match before; other starts within the run would fail in the same way.
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

LOOSE = {
    "email": r"[A-Za-z0-9._%+-]{1,64} ?(?:[(\[]at[)\]]| at |@) ?[A-Za-z0-9-]{1,63}"
             r"(?: ?(?:[(\[]dot[)\]]| dot ) ?[A-Za-z0-9-]{2,63}){1,4}",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){4,7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ./_-]{1,3}[0-9]{4}){3}(?![0-9])",
    "phone": r"(?<![0-9+.,/-])(?:\(?[0-9]{2,5}\)?[ ./-]{1,2}){1,4}[0-9]{2,8}(?![0-9])",
}

_CUES = {
    "email": r"(?i)\b(e-?mail|mail|contact|write|reach)\b",
    "ip": r"(?i)\b(ip|host|server|client|address|login)\b",
    "card": r"(?i)\b(card|visa|mastercard|credit|debit|pay\w*)\b",
    "phone": r"(?i)\b(phone|tel|telephone|mobile|cell|call|fax|dial|whatsapp)\b",
}
_OTHER_CUES = r"(?i)\b(version|isbn|order|invoice|serial|page|section|date|between|years?|item|article|ref|mac)\b"
_DATE = r"^(\d{4}[-/.]\d{1,2}[-/.]\d{1,2}|\d{1,2}[-/.]\d{1,2}[-/.]\d{2,4}|\d{4} ?[-/] ?\d{4})$"


def _let(value: Column, use) -> Column:
    return F.transform(F.array(value), use)[0]


def _running_totals(numbers: Column) -> Column:
    """Sums of an array up to each element, in log2(n) passes over it."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1)).cast("int"))
    return F.aggregate(steps, numbers, lambda sums, step: F.transform(
        sums, lambda x, i: x + F.coalesce(F.get(sums, i - F.call_function("shiftleft", F.lit(1), step)), F.lit(0))))


def matches(text: Column, pattern: str) -> Column:
    """Matches of a pattern as (start, end, match, before, after), in code
    points, with some of the text around each."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def located(both: Column) -> Column:
        gaps, found = both["gaps"], both["found"]
        sizes = F.transform(found, lambda m, i: F.length(F.get(gaps, i)) + F.length(m))
        return _let(_running_totals(sizes), lambda ends: F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m)).alias("start"), F.get(ends, i).alias("end"), m.alias("match"),
            F.right(F.get(gaps, i), F.lit(24)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(16)).alias("after"))))

    return _let(F.struct(gaps.alias("gaps"), found.alias("found")), located)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _confirmed(kind: str, match: Column) -> Column:
    digits = _digits(match)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def features(kind: Column, match: Column, before: Column, after: Column) -> Column:
    """Form and surroundings of a proposed span, as numbers."""
    digits = _digits(match)
    cue = F.lit(False)
    for name, pattern in _CUES.items():
        cue = cue | ((kind == name) & before.rlike(pattern))
    found = [F.array_position(F.lit(list(KINDS)), kind), F.length(match), F.length(digits),
             F.size(F.split(match, r"[^0-9A-Za-z]+")), F.size(F.array_distinct(F.split(digits, ""))),
             cue, before.rlike(_OTHER_CUES), match.rlike(_DATE), F.call_function("luhn_check", digits), match.contains("("),
             match.contains("."), match.rlike("(?i)dot"), before.rlike(r"[$€£#§]\s*$"),
             after.rlike(r"^\s*(%|[$€£]|(km|kg|cm|mm|ml|mb|gb|m|g)\b)"),
             match.rlike(r"[(\[]at")]
    return F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in found])


# Made-up forms of spans, personal ones and others; # stands for any digit.
_PERSONAL = {
    "phone": ["(###) ###-####", "###-###-####", "0### ######", "0## #### ####", "## ## ## ## ##", "### ### ####",
              "###.###.####", "0#### ######", "(0##) #### ####", "0## ### ## ##", "0###/######", "0##-####-####"],
    "card": ["4###  ####  ####  ####", "5###.####.####.####", "4###/####/####/####", "5###_####_####_####",
             "4###.####.####.####", "5### - #### - #### - ####"],
    "ip": ["2001:0db#:##a#:0000:0000:#a2e:0#7#:7##4", "fe80:0:0:0:##b#:#ff:fe#:#c##", "2a0#:##c0:#:#:#:#:#:#f",
           "fd##:#a:b#:#:##:#:c:##", "2600:1f##:4#a:##00:b#:#:#:##", "2001:#:#:#:#:#:#:##e"],
    "email": ["ann##(at)mail#(dot)example", "j.doe at host# dot org", "info[at]shop##[dot]com", "kim(at)firm(dot)example",
              "lee[at]office[dot]net", "sam.roe at web dot net", "o_neil(at)uni#(dot)edu", "pat@club dot org", "max#[at]post[dot]example"],
}
_OTHER = {
    "phone": ["20##-0#-1#", "1#/0#/20##", "19##-20##", "## ###", "978-#-##-######", "# ### ###", "##.####", "#### ####",
              "0#.1#.19##", "1#-0#-##", "20##/1#/2#", "## ### ###", "###.##", "20##-##", "### / ###", "##-##", "1#.###.###", "## ##",
              "####.####.####.####", "#### #### #### ####", "####/####/####/####"],
    "card": ["20## 20## 20## 20##", "0000.####.0000.####", "10## 10## 10## 10##", "19##/19##/20##/20##", "0###-0###-0###-0###",
             "1### - 1### - 2### - 2###"],
    "ip": ["0#:1#:2#:3#:4#", "#a:##:c#:##:#e:##", "1:2:3:4:#", "0#:##:##:##:##", "a#:b#:c#:d#:e#:f#", "##:##:##:##:##:##"],
    "email": ["room ## at door ## dot three", "look at the dot above", "stay at one dot only", "pixel at a dot of", "arrive at noon dot and",
              "aim at red dot then", "point at every dot you", "meet at ten dot sharp", "stare at this dot for"],
}
# Made-up surroundings (before, after) that speak for personal data, against it, or neither.
_SETTINGS = {
    1: [("please call ", " today"), ("Phone: ", ""), ("tel ", ", ext"), ("my mobile is ", "."), ("e-mail me: ", " soon"),
        ("contact ", " for more"), ("paid by card ", " yesterday"), ("Visa ", " exp"), ("server ", " answered"), ("ip ", " was seen"),
        ("write to ", " please"), ("credit card no. ", ","), ("fax ", " or"), ("login from ", " failed")],
    0: [("version ", " fixes"), ("order ", " was sent"), ("ISBN ", ", hardcover"), ("between ", " and later"), ("serial ", " printed"),
        ("section ", " says"), ("a total of $", " in all"), ("about ", "% of it"), ("invoice ", " is due"), ("item ", " sold out"),
        ("weighs ", " kg now"), ("on page ", " we read")],
    None: [("and then ", " they said"), ("", ""), ("it was ", " again"), ("so ", " it is"), ("here: ", "."), ("the old ", " one")],
}


def training_examples(spark: SparkSession, copies: int = 3) -> DataFrame:
    """Made-up spans in made-up surroundings with their label: a personal form
    is personal unless its surroundings speak against it. Every third form and
    every third setting is held back (`new_form`, `new_setting`)."""
    forms = [(kind, label, form, i % 3 == 2) for label, known in ((True, _PERSONAL), (False, _OTHER))
             for kind in KINDS for i, form in enumerate(known[kind])]
    settings = [(before, after, speaks != 0, i % 3 == 2) for speaks, known in _SETTINGS.items()
                for i, (before, after) in enumerate(known)]
    forms = spark.createDataFrame(forms, "kind string, personal boolean, form string, new_form boolean")
    settings = spark.createDataFrame(settings, "before string, after string, fits boolean, new_setting boolean")
    digit = lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("form", "before", "copy", i), F.lit(10)).cast("string")).otherwise(c)
    filled = F.array_join(F.transform(F.split("form", ""), digit), "")
    # the last digit of a card number is a check digit
    most = F.expr("left(match, length(match) - 1)")
    valid = F.filter(F.transform(F.lit([str(d) for d in range(10)]), lambda d: F.concat(most, d)),
                     lambda number: F.call_function("luhn_check", _digits(number)))[0]
    # two short lists of constants
    return forms.join(settings, F.lit(True)).withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies)))) \
        .withColumn("match", filled).select(
        "kind", F.when((F.col("kind") == "card") & F.col("personal"), valid).otherwise(F.col("match")).alias("match"), "before", "after",
        (F.col("personal") & F.col("fits")).cast("double").alias("label"), "new_form", "new_setting")


@dataclass
class SpanModel:
    """Trees as nested (feature, bound, lower, upper) or a number, with their
    weights, and the least score of each kind."""
    trees: list
    thresholds: dict[str, float]

    def score(self, found: Column) -> Column:
        def walk(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            feature, bound, lower, upper = node
            return F.when(F.get(found, F.lit(feature)) <= bound, walk(lower)).otherwise(walk(upper))
        return sum((walk(tree) * weight for weight, tree in self.trees), F.lit(0.0))


def _read_tree(lines: list[str]):
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return float(line.split()[1])
    feature, bound = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    lower = _read_tree(lines)
    lines.pop(0)  # Else
    return int(feature), float(bound), lower, _read_tree(lines)


def fit(spark: SparkSession, precision: float = 0.9) -> SpanModel:
    """Train the trees, then set the thresholds on forms in surroundings that are
    both new to them: midway between the last score at which the precision holds
    and the next. A kind that never reaches the precision proposes nothing."""
    rows = training_examples(spark).select("kind", "label", "new_form", "new_setting", features(
        F.col("kind"), F.col("match"), F.col("before"), F.col("after")).alias("found"))
    rows = materialize(rows.coalesce(1), "span-examples")  # read many times in training
    trained = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.4, seed=7).fit(
        rows.where("not new_form and not new_setting").select("label", array_to_vector("found").alias("features")))
    trees = [(float(w), _read_tree(t.toDebugString.strip().splitlines()[1:]))
             for w, t in zip(trained.treeWeights, trained.trees)]
    model = SpanModel(trees, {})
    held = rows.where("new_form and new_setting").select("kind", "label", model.score(F.col("found")).alias("score")).collect()
    for kind in KINDS:
        ranked = sorted(((r["score"], r["label"]) for r in held if r["kind"] == kind), reverse=True)
        right, least = 0.0, float("inf")
        for n, (score, label) in enumerate(ranked, 1):
            right += label
            if score > 0 and right / n >= precision and (n == len(ranked) or ranked[n][0] < score):
                least = (score + max(ranked[n][0], 0.0)) / 2 if n < len(ranked) else score / 2
        model.thresholds[kind] = least
    return model


def spans(text: Column, model: SpanModel) -> Column:
    """Personal data in a text as (kind, start, end, exact), exact ones first
    by kind and start, then accepted proposals."""
    def of(kind: str, found: Column, exact: bool) -> Column:
        return F.transform(found, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"),
                                                     m["end"].alias("end"), F.lit(exact).alias("exact")))

    def accepted(kind: str) -> Column:
        # what an exact pattern matches is passed over, so proposals lie outside
        taken = "|".join(p for p in EXACT.values() if p != EXACT["card"])
        proposed = F.filter(matches(text, f"(?:{taken})|{LOOSE[kind]}"), lambda m: ~m["match"].rlike(f"^(?:{taken})$"))
        if kind == "phone":  # no shorter or longer numbers are in use
            proposed = F.filter(proposed, lambda m: F.length(_digits(m["match"])).between(7, 15))
        good = F.filter(proposed, lambda m: _let(
            features(F.lit(kind), m["match"], m["before"], m["after"]),
            lambda found: model.score(found) >= model.thresholds[kind]))
        return of(kind, good, False)

    exact = F.concat(*[of(k, F.filter(matches(text, EXACT[k]), lambda m: _confirmed(k, m["match"])), True) for k in KINDS])
    loose = [accepted(k) for k in KINDS if model.thresholds[k] < float("inf")]
    same = lambda found, exact: F.transform(found, lambda s: F.struct(s["kind"], s["start"], s["end"], F.lit(exact).alias("exact")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,exact:boolean>>")
    if not loose:
        everything = exact
    else:
        everything = _let(exact, lambda e: F.concat(e, same(F.array_except(same(F.concat(*loose), True), e), False)))
    # every kind needs a digit, an @ or a spelled-out one
    return F.when(text.rlike(r"[0-9@]|(?i:[\[( ]dot[\]) ])"), everything).otherwise(none)


def find_personal_data(docs: DataFrame, model: SpanModel, name: str = "personal_data",
                       text: str = "text") -> DataFrame:
    """All rows and columns of `docs`, and the column `name` with the spans of
    each text; null and empty texts have none. A column of that name is replaced."""
    return docs.withColumn(name, spans(F.coalesce(F.col(text).cast("string"), F.lit("")), model))


def masked(text: Column, found: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that
    overlap become one, named by the first."""
    ordered = F.array_sort(F.transform(found, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))
    step = lambda done, s: F.struct(
        F.greatest(done["at"], s["end"]).alias("at"),
        F.when(s["start"] < done["at"], done["kept"]).otherwise(F.concat(
            done["kept"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
            F.lit("["), F.upper(s["kind"]), F.lit("]"))).alias("kept"))
    return F.when(F.size(found) > 0, F.aggregate(ordered, start, step, lambda done: F.concat(
        done["kept"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document: counts of confirmed spans by kind, a
    digest of them, and all spans."""
    found = find_personal_data(documents(spark, base_dir).select("doc_id", "text"), fit(spark))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    exact = F.filter("personal_data", lambda s: s["exact"])
    rank = F.lit(list(KINDS))
    by_kind = F.array_sort(F.transform("personal_data", lambda s: F.struct(
        F.array_position(rank, s["kind"]), s["start"], s["end"], s["kind"])))
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["exact"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(written(exact), 256).alias("base_sha256"), written(by_kind).alias("spans"))
