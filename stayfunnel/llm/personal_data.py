"""Finding and masking personal data in text.

Regular expressions propose spans, checksums and ranges confirm them, and
words near a span raise its score. Kinds whose pattern alone says little, such
as identity numbers, count only with such a word beside them. Everything runs
as Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayfunnel.llm.common import read_table

#: Least score of a span that is reported; confirmed kinds start above it.
MIN_SCORE = 0.5
CONTEXT_BONUS = 0.3
#: Characters before a span in which context words count.
CONTEXT_CHARS = 40


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(text: Column) -> Column:
    """The digits of ``text`` pass the Luhn checksum."""
    def value(digit: Column, at: Column) -> Column:
        n = digit.cast("int")
        doubled = F.when(n > 4, 2 * n - 9).otherwise(2 * n)
        return F.when(at % 2 == 1, doubled).otherwise(n)

    total = F.aggregate(F.transform(F.split(F.reverse(_digits(text)), ""), value), F.lit(0), lambda a, x: a + x)
    return total % 10 == 0


def mod97_valid(text: Column) -> Column:
    """``text`` is an account number whose check digits leave remainder 1 by 97."""
    code = F.regexp_replace(text, " ", "")
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))

    def step(rest: Column, char: Column) -> Column:
        digit = F.ascii(char) - 48
        return F.when(digit < 10, (rest * 10 + digit) % 97).otherwise((rest * 100 + digit - 7) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _digits_between(least: int, most: int) -> Callable[[Column], Column]:
    return lambda text: F.length(_digits(text)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """A kind of personal data.

    ``hint`` is a cheap expression that any text with a match satisfies;
    quantifiers are possessive where nothing can be given back, so a long run
    of one kind of character takes linear time and no stack.
    """

    name: str
    hint: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    mark: str = ""


KINDS = (
    Kind("email", "@",
         r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda text: F.lit(True), 0.7, "mail|contact|write"),
    Kind("ip", ".",
         r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda text: F.forall(F.split(text, r"\."), lambda part: part.try_cast("double") <= 255),
         0.5, "ip|address|host|server"),
    Kind("card", "",
         r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
         luhn_valid, 0.7, "card|credit|visa|payment"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", _digits_between(10, 15), 0.6, "phone|call|tel|mobile|fax"),
    Kind("iban", "",
         r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         mod97_valid, 0.7, "iban|account|bank|konto"),
    Kind("ssn", "-", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda text: ~F.substr(text, F.lit(1), F.lit(3)).isin("000", "666"), 0.3, "ssn|social security"),
    # a phone and a card number side by side form one run of digits that neither rule above accepts
    Kind("tel", "+", r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{1,4}\)|[0-9]{2,4})(?:[\x20.-]?[0-9]{3,4}){2}(?![0-9])",
         _digits_between(10, 15), 0.5, "phone|call|tel|mobile|fax", "PHONE"),
    Kind("pan", "", r"(?<![0-9])[3-6][0-9]{3}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
         luhn_valid, 0.6, "card|credit|visa|payment", "CARD"),
)
#: Kinds that are always reported; a span of another kind counts only where none of these lies.
BASE_KINDS = ("email", "ip", "card", "phone")

_SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,score:double>"
_SPANS = f"array<{_SPAN}>"
#: Array elements handled between two cuts. An array can only grow by being
#: copied, so long ones are made of blocks: time stays near linear.
BLOCK = 512


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running(items: Column, carry: Column, kind: str, step: Callable, begin: Callable | None = None,
             finish: Callable = lambda done: F.flatten(done["out"])) -> Column:
    """Walk through an array with a running state and gather what each element adds.

    ``step(done, item)`` returns the next ``done``, a struct of ``carry`` and
    of ``out``, the values of type ``kind`` gathered in this block.
    ``begin(carry, block)`` may prepare the state for a block.
    """
    def walk(items: Column) -> Column:
        def block(done: Column, first: Column) -> Column:
            def run(part: Column) -> Column:
                state = begin(done["carry"], part) if begin else done["carry"]
                return F.aggregate(
                    part, F.struct(state.alias("carry"), F.array().cast(f"array<{kind}>").alias("out")), step,
                    lambda end: F.struct(end["carry"].alias("carry"), F.concat(done["out"], F.array(end["out"])).alias("out")))
            return _bind(F.slice(items, first + 1, BLOCK), run)

        start = F.struct(carry.alias("carry"), F.array().cast(f"array<array<{kind}>>").alias("out"))
        return F.aggregate(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), start, block, finish)
    return _bind(items, walk)


def _added(done: Column, carry: Column, value: Column, when: Column) -> Column:
    return F.struct(carry.alias("carry"), F.when(when, F.concat(done["out"], F.array(value))).otherwise(done["out"]).alias("out"))


def _spans_of(text: Column, rank: int, kind: Kind) -> Column:
    """Confirmed spans of one kind: what lies between the matches gives their positions."""
    parts = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("found"))

    def add(done: Column, part: Column) -> Column:
        start = done["carry"]["at"] + F.length(part["gap"])
        match = F.coalesce(part["found"], F.lit(""))
        end = start + F.length(match)
        before = F.right(F.concat(done["carry"]["before"], part["gap"]), F.lit(CONTEXT_CHARS))
        score = kind.score + F.when(F.lower(before).rlike(rf"\b(?:{kind.context})"), CONTEXT_BONUS).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score")).cast(_SPAN)
        carry = F.struct(end.alias("at"), F.right(F.concat(before, match), F.lit(CONTEXT_CHARS)).alias("before"))
        return _added(done, carry, span, F.when(part["found"].isNotNull(), kind.confirm(part["found"])).otherwise(False))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("before"))
    return F.when(text.contains(kind.hint) & text.rlike(kind.pattern), _running(parts, start, _SPAN, add)) \
            .otherwise(F.array().cast(_SPANS))


def _without_covered(spans: Column) -> Column:
    """Sorted ``spans`` without those of further kinds that overlap one of ``BASE_KINDS``."""
    is_base = lambda s: s["rank"] < len(BASE_KINDS)

    def after_base(done: Column, s: Column) -> Column:
        reach = F.when(is_base(s), F.greatest(done["carry"], s["end"])).otherwise(done["carry"])
        return _added(done, reach, s, is_base(s) | (s["start"] >= done["carry"]))

    def before_base(done: Column, s: Column) -> Column:
        next_start = F.when(is_base(s), s["start"]).otherwise(done["carry"])
        return _added(done, next_start, s, is_base(s) | (s["end"] <= done["carry"]))

    forward = _running(spans, F.lit(0).cast("bigint"), _SPAN, after_base)
    return F.reverse(_running(F.reverse(forward), F.lit(2**62), _SPAN, before_base))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``pii_spans``: start, end (exclusive, in characters), kind and score.

    Spans are in order of their start. Those of ``BASE_KINDS`` may overlap.
    A NULL or empty text has none. A column of that name is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    each = {kind.name: _spans_of(text, i, kind) for i, kind in enumerate(KINDS)}
    base = F.concat(*[each[k] for k in BASE_KINDS])
    more = F.filter(F.concat(*[v for k, v in each.items() if k not in BASE_KINDS]), lambda s: s["score"] >= MIN_SCORE)
    # two steps, so that the patterns run once and not once for every use of their spans
    found = docs.withColumn("pii_spans", F.struct(base.alias("base"), more.alias("more")))
    every = F.array_sort(F.concat("pii_spans.base", "pii_spans.more"))
    return found.withColumn("pii_spans", F.when(F.size("pii_spans.more") > 0, _without_covered(every)).otherwise(every))


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, that of the first. Texts without any
    stay as they are, NULL included.
    """
    text = F.col(text_col)
    marks = F.create_map(*[F.lit(x) for k in KINDS for x in (k.name, k.mark or k.name.upper())])

    def cut(carry: Column, block: Column) -> Column:
        """The part of the text that a block of spans lies in, so that no step searches the whole text."""
        length = F.array_max(F.transform(block, lambda s: s["end"])) - carry["at"]
        part = F.substr(text, (carry["at"] + 1).cast("int"), F.coalesce(length, F.lit(0)).cast("int"))
        return F.struct(carry["at"].alias("at"), carry["at"].alias("from"), part.alias("part"))

    def add(done: Column, span: Column) -> Column:
        carry = done["carry"]
        gap = F.substr(carry["part"], (carry["at"] - carry["from"] + 1).cast("int"), (span["start"] - carry["at"]).cast("int"))
        after = F.struct(F.greatest(carry["at"], span["end"]).alias("at"), carry["from"].alias("from"), carry["part"].alias("part"))
        return _added(done, after, F.concat(gap, F.lit("["), marks[span["kind"]], F.lit("]")), span["start"] >= carry["at"])

    zero = F.lit(0).cast("bigint")
    masked = _running(F.col("pii_spans"), F.struct(zero.alias("at"), zero.alias("from"), F.lit("").alias("part")), "string", add, cut,
                      lambda done: F.concat(F.array_join(F.flatten(done["out"]), ""),
                                            F.substr(text, (done["carry"]["at"] + 1).cast("int"))))
    return (find_personal_data(docs, text_col)
            .withColumn(text_col, F.when(F.size("pii_spans") > 0, masked).otherwise(text)).drop("pii_spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("pii_spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *[count(k) for k in BASE_KINDS], F.sha2(line(base), 256).alias("base_sha256"),
                        line(F.col("pii_spans")).alias("spans"), *[count(k.name) for k in KINDS if k.name not in BASE_KINDS])
