"""Personal data in texts: generators propose spans, boosted trees choose.

Strict patterns with their checks give spans that always count. Loose patterns
propose more: numbers and addresses in other spellings. Gradient-boosted trees
rate those by their format and the words before them, and a threshold
calibrated on examples held out from training decides. The trees are turned
into one column expression, so texts are searched without leaving Spark.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.spans import apart_from, let, matches, replaced, spans

#: A match may start where the last one ended, but not inside of a longer run.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}$"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: The generators of further candidates: rows of numbers, and the parts of a row
#: that can begin or end a number.
NUMBERS = r"(?<![0-9A-Za-z.])\(?(?=[0-9](?:[\x20()./:-]{0,2}[0-9]){6})[0-9]++(?![A-Za-z])(?:[\x20()./:-]{1,2}[0-9]++(?![A-Za-z]))*+"
PART = r"\(?[0-9](?:[().-]{0,2}[0-9])*+"
#: Parts of one number, unless it is the whole row, and its fewest digits.
MOST_PARTS, LEAST_DIGITS = 5, 7
WRITTEN_EMAIL = r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++"
CONTEXT = r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|ssn|passport|contact|card|account|iban)\b[^A-Za-z0-9]*$"
#: Characters before a candidate in which such a word counts.
BEFORE = 16

#: Formats that examples for training follow, 9 standing for any digit: numbers
#: that identify a person, and numbers that don't.
PERSONAL = (
    "(999) 999-9999", "999-999-9999", "999.999.9999", "999 999 9999", "999-99-9999", "0999 9999999", "0999/9999999",
    "099 9999 9999", "9999 9999 9999 9999", "9999-9999-9999-9999", "1-999-999-9999", "1 (999) 999-9999",
)
OTHER = (
    "1999-12-99", "2099-01-99", "99.12.2099", "99/12/1999", "1999-2099", "2099-12-99 12:59:59", "12:59:59 99", "999-9-99-999999-9",
    "1999 2099 2099", "99 99 99 99 99 99", "9999999", "999999999999", "9 9 9 9 9 9 9 9", "10.1999/999999", "2099/99/999999",
)
#: Neighbouring numbers, and pieces of them, taken for one.
JOINED = (
    "2099-12-99 999-999-9999", "999-999-9999 999-999-9999", "999-999-9999/999-999-9999", "(999) 999-9999 (999) 999-9999", "999 999 9999 999 999 9999",
    "999 999 9999 999 999", "999-9999 (999", "999-9999 (999) 999-9999", "2099-12-99 12", "2099-12-99 12:59", "12:59:59 999-999-9999", "59 999-999-9999",
    "999-999-9999 999", "999-999-9999 99", "99 12 2099 9999 9999 9999 9999", "9999 9999999 2099-12-99", "999999 12:59", "10.1999/999999 12", "99 (999) 999-9999 99",
)
EXAMPLES = 9000
FEATURES = ("digits", "groups", "longest", "shortest", "brackets", "dashes", "dots", "slashes", "colons", "spaces", "year", "context")


def luhn(digits: Column) -> Column:
    doubled = F.translate(digits, "0123456789", "0246813579")

    def digit(c: Column, i: Column) -> Column:
        return F.substring(F.when(i % 2 == 1, doubled).otherwise(digits), F.char_length(digits) - i, F.lit(1)).cast("int")

    places = F.sequence(F.lit(0), F.char_length(digits) - 1)
    return F.aggregate(F.transform(places, digit), F.lit(0), lambda s, d: s + d) % 10 == 0


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def valid_card(found: Column) -> Column:
    n = F.char_length(digits_of(found))
    return F.when(n.between(12, 19), let(digits_of(found), luhn)).otherwise(False)


def features(found: Column, before: Column) -> dict[str, Column]:
    """Format and context of a candidate, by name."""
    groups = F.regexp_extract_all(found, F.lit("[0-9]+"), F.lit(0))
    lengths = F.transform(groups, F.char_length)
    count = lambda pattern: F.char_length(found) - F.char_length(F.regexp_replace(found, pattern, ""))
    return {
        "digits": F.char_length(digits_of(found)), "groups": F.size(groups),
        "longest": F.array_max(lengths), "shortest": F.array_min(lengths),
        "brackets": count(r"[()]"), "dashes": count("-"), "dots": count(r"\."), "slashes": count("/"), "colons": count(":"), "spaces": count(" "),
        "year": found.rlike(r"(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])").cast("int"),
        "context": before.rlike(CONTEXT).cast("int"),
    }


def examples(spark: SparkSession) -> DataFrame:
    """Made-up numbers in known formats, some behind a telling word."""
    draw = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    formats = F.array(*map(F.lit, PERSONAL + OTHER + JOINED))
    rows = spark.range(EXAMPLES).withColumn("format_no", draw("format", len(PERSONAL + OTHER + JOINED)))
    number = F.array_join(
        F.transform(F.split(F.get(formats, F.col("format_no")), ""), lambda c, i: F.when(c == "9", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string")).otherwise(c)), ""
    )
    personal = F.col("format_no") < len(PERSONAL)
    word = F.when(draw("context", 10) < F.when(personal, 5).otherwise(1), "phone: ").otherwise("the ")
    made = rows.select("id", number.alias("found"), word.alias("before"), personal.cast("double").alias("label"))
    return made.select("id", "label", *(c.cast("double").alias(n) for n, c in features(F.col("found"), F.col("before")).items()))


class SpanModel:
    """Boosted trees as a column expression, with their threshold."""

    def __init__(self, spark: SparkSession, precision: float = 0.98) -> None:
        rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples(spark)).select("id", "label", "features")
        model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=1).fit(rows.where("id % 3 != 0"))
        self.trees = [(w, t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]
        held_out = model.transform(rows.where("id % 3 = 0")).select((vector_to_array("rawPrediction")[1]).alias("score"), "label")
        self.threshold = calibrated([(r.score, r.label) for r in held_out.collect()], precision)

    def score(self, of: dict[str, Column]) -> Column:
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(node.prediction())
            split = node.split()
            return F.when(of[FEATURES[split.featureIndex()]] <= split.threshold(), walk(node.leftChild())).otherwise(walk(node.rightChild()))

        return sum((w * walk(root) for w, root in self.trees), F.lit(0.0))

    def rate(self, found: Column, before: Column) -> Column:
        made = F.struct(*(c.alias(n) for n, c in features(found, before).items()))
        return let(made, lambda f: self.score({n: f[n] for n in FEATURES}))


def calibrated(scored: list[tuple[float, float]], precision: float) -> float:
    """The lowest score from which on as many examples as asked are personal data."""
    best, right = float("inf"), 0.0
    ranked = sorted(scored, reverse=True)
    for n, (score, label) in enumerate(ranked, 1):
        right += label
        last_of_equal = n == len(ranked) or ranked[n][0] < score
        if last_of_equal and right / n >= precision:
            best = score
    return best


def candidates(row: Column) -> Column:
    """Numbers that a row of them may consist of; they overlap."""

    def joined(parts: Column) -> Column:
        def number(first: Column, last: Column) -> Column:
            found = F.substring(row["found"], first["start"] + 1, last["end"] - first["start"])
            return F.struct((row["start"] + first["start"]).alias("start"), (row["start"] + last["end"]).alias("end"), found.alias("found"))

        some = F.flatten(F.transform(parts, lambda first, i: F.transform(F.slice(parts, i + 1, F.lit(MOST_PARTS)), lambda last: number(first, last))))
        return F.when(F.size(parts) > MOST_PARTS, F.array_append(some, row)).otherwise(some)

    return F.filter(let(matches(row["found"], PART), joined), lambda m: F.char_length(digits_of(m["found"])) >= LEAST_DIGITS)


def best_apart(rated: Column) -> Column:
    """Of overlapping candidates the one with the highest score, then the longest."""
    ranked = F.sort_array(F.transform(rated, lambda m: F.struct((-m["score"]).alias("rank"), (m["start"] - m["end"]).alias("size"), m["start"].alias("start"), m["end"].alias("end"))))
    none = F.array().cast("array<struct<rank:double,size:int,start:int,end:int>>")
    return F.aggregate(ranked, none, lambda kept, m: F.when(F.size(apart_from(F.array(m), kept)) > 0, F.array_append(kept, m)).otherwise(kept))


def find_personal_data(docs: DataFrame, model: SpanModel | None = None, text_column: str = "text") -> DataFrame:
    """Adds known and found: sorted spans of personal data in the whole text.

    `known` has e-mail addresses, IPv4 addresses, payment cards with a valid
    check digit and international phone numbers ("email", "ip", "card",
    "phone"). `found` adds other spellings that the model chooses ("number",
    "written_email"). A null or empty text has no spans. Columns named known or
    found are replaced.
    """
    model = model or SpanModel(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.sort_array(
        F.concat(
            spans(text, "email", 0, EMAIL),
            spans(text, "ip", 1, IP, lambda m: m.rlike(IP_PARTS)),
            spans(text, "card", 2, CARD, valid_card),
            spans(text, "phone", 3, PHONE, lambda m: F.char_length(digits_of(m)).between(9, 15)),
        )
    )

    def before(m: Column) -> Column:
        return F.substring(text, F.greatest(m["start"] - BEFORE, F.lit(0)) + 1, F.least(m["start"], F.lit(BEFORE)))

    def choose(row: Column) -> Column:
        rated = F.transform(
            apart_from(candidates(row), F.col("known")), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), model.rate(m["found"], before(m)).alias("score"))
        )
        return best_apart(F.filter(rated, lambda m: m["score"] >= model.threshold))

    numbers = F.transform(
        F.flatten(F.transform(matches(text, NUMBERS), choose)),
        lambda m: F.struct(m["start"].alias("start"), F.lit(4).alias("kind_no"), m["end"].alias("end"), F.lit("number").alias("kind")),
    )
    more = F.concat(numbers, spans(text, "written_email", 5, WRITTEN_EMAIL))
    return docs.withColumn("known", known).withColumn("found", F.sort_array(F.concat("known", apart_from(more, F.col("known")))))


def redact(docs: DataFrame, model: SpanModel | None = None, text_column: str = "text") -> DataFrame:
    """The same rows and columns, with the kind of data in its place in the text.
    A null text stays null."""
    found = find_personal_data(docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text")), model)
    text = F.when(F.col("text").isNotNull(), replaced(F.col("text"), F.col("found")))
    return found.select(*((text if c == text_column else F.col("row").getField(c)).alias(c) for c in docs.columns))
