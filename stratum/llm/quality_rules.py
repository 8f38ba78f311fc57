"""Quality rules: countable traits of a text, and a decision list learned from labelled documents.

The list is grown by sequential covering.  Each rule is a conjunction of
thresholds on traits; it starts empty, takes the condition that separates
labelled bad documents best, and is pruned on rows held out from growing it.
Rows that a rule covers are set aside and the next rule is grown on the rest.
The result is one ordered ``CASE`` expression that a person can read.  Traits,
statistics and verdicts are all Spark SQL.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.blocks import any_names, stage

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ALL_COUNTS = (*COUNTS, "n_capitals", "n_shouts", "n_digits")
# What the learned rules look at, as shares, so that a rule means the same for short and long texts.
TRAITS = {
    "symbols_per_word": "n_symbols / n_words",
    "word_length": "word_chars / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_words_share": "n_repeat_words / n_words",
    "capitals_share": "n_capitals / word_chars",
    "shouts_per_word": "n_shouts / n_words",
    "digits_share": "n_digits / word_chars",
}
BLANKS = r"' \t\n\u000b\u000c\r'"


@any_names
def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts in ``COUNTS`` and those behind ``TRAITS`` for each whole text (null: all zero).

    Words are cut at ASCII white space.  ``n_dup_lines`` are lines with a word
    that equal an earlier line; ``n_repeat_words`` are words inside a three-word
    sequence that the text holds twice or more.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.drop(*ALL_COUNTS)
    counted = (
        docs
        .withColumn("_text", text)
        .withColumn("_words", F.expr(r"filter(split(_text, '[ \\t-\\r]'), w -> w != '')"))
        .withColumn("_lines", F.expr(f"filter(split(_text, '\\n'), l -> btrim(l, {BLANKS}) != '')"))
        .withColumn("n_words", F.size("_words").cast("bigint"))
        # Each three-word sequence as a hash with its place, sorted so that equal ones are neighbours.
        .withColumn("_triples", F.expr("""if(n_words < 3, array(), sort_array(transform(sequence(0, int(n_words) - 3),
            i -> struct(xxhash64(_words[i], _words[i + 1], _words[i + 2]) as h, i as at))))"""))
        .withColumn("_again", F.expr("""sort_array(transform(filter(_triples, (x, i) ->
            (i > 0 and _triples[greatest(i, 1) - 1].h = x.h) or coalesce(get(_triples, i + 1).h = x.h, false)), x -> x.at))"""))
        .withColumn("n_repeat_words", F.expr("aggregate(transform(_again, (at, i) -> least(3, coalesce(get(_again, i + 1) - at, 3))), 0L, (a, x) -> a + x)"))
        .withColumn("n_dup_lines", F.expr("bigint(size(_lines) - size(array_distinct(_lines)))"))
        .withColumn("word_chars", F.expr("aggregate(_words, 0L, (a, w) -> a + length(w))"))
        .withColumn("n_symbols", F.expr("bigint(regexp_count(_text, '[#*$%&|<>]'))"))
        .withColumn("n_capitals", F.expr("bigint(regexp_count(_text, '[A-Z]'))"))
        .withColumn("n_shouts", F.expr("bigint(regexp_count(_text, '!'))"))
        .withColumn("n_digits", F.expr("bigint(regexp_count(_text, '[0-9]'))"))
    )
    # Filters on the counts stay above inline(); pushed below, they would repeat the work many times over.
    return counted.select(*docs.columns, F.inline(F.array(F.struct(*ALL_COUNTS))))


def trait(name: str) -> Column:
    """A trait's value; 0 where a text has no words."""
    return F.expr(f"if(n_words = 0, 0D, {TRAITS[name]})")


@dataclass(frozen=True)
class Condition:
    trait: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.trait} {'>' if self.above else '<='} {self.threshold:.6g}"

    def column(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold


class DecisionList:
    """Ordered rules; the first one that holds names the reason to reject a text."""

    def __init__(self, rules: list[list[Condition]]):
        self.rules = rules

    def reason(self) -> Column:
        """The text of the first rule that holds, null if none does."""
        out = F.lit(None).cast("string")
        for rule in reversed(self.rules):
            out = F.when(_all(rule, trait), F.lit(" and ".join(map(str, rule)))).otherwise(out)
        return out


def _all(rule: list[Condition], value) -> Column:
    out = F.lit(True)
    for condition in rule:
        out = out & condition.column(value(condition.trait))
    return out


def _gain(bad: int, good: int, all_bad: int, all_good: int) -> float:
    """Information gained on the bad rows that a condition keeps."""
    return bad * (log2(bad / (bad + good)) - log2(all_bad / (all_bad + all_good))) if bad else 0.0


def learn_rules(labelled: DataFrame, bad_col: str, max_rules: int = 8, max_conditions: int = 3, bins: int = 64,
                min_precision: float = 0.95, min_covered: int = 5) -> DecisionList:
    """Learn reasons to reject from rows with text counts and a boolean ``bad_col``.

    Each step reads one table of counts per trait and threshold (at most
    ``bins`` thresholds each).  A rule stays if, on held-out rows, at least
    ``min_precision`` of what it covers is bad.  Without bad rows there are no rules.
    """
    names = list(TRAITS)
    rows = labelled.select(F.col(bad_col).alias("bad"), *[trait(n).alias(n) for n in names], (F.xxhash64(*labelled.columns) % 3 == 0).alias("held")).where("bad is not null")
    rows = stage(rows, "labelled-traits")
    steps = [i / bins for i in range(1, bins)]
    cuts = {n: sorted(set(v or [])) for n, v in rows.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first().asDict().items()}
    rules: list[list[Condition]] = []
    left = rows
    while len(rules) < max_rules:
        rule: list[Condition] = []
        while len(rule) < max_conditions:
            best = _best_condition(left.where("not held").where(_all(rule, F.col)), names, cuts)
            if best is None:
                break
            rule.append(best[0])
            if not best[1]:
                break
        if not rule:
            break
        count = lambda k, bad: F.count_if((F.col("bad") == bad) & _all(rule[:k], F.col))
        counts = left.where("held").agg(*[count(k, bad).alias(f"{k}{bad}") for k in range(1, len(rule) + 1) for bad in (True, False)]).first()
        kept = max(range(1, len(rule) + 1), key=lambda k: ((counts[f"{k}True"] + 1) / (counts[f"{k}True"] + counts[f"{k}False"] + 2), -k))
        bad, good = counts[f"{kept}True"], counts[f"{kept}False"]
        if bad < min_covered or bad < min_precision * (bad + good):
            break
        rules.append(rule[:kept])
        left = left.where(~_all(rule[:kept], F.col))
    return DecisionList(rules)


def _best_condition(rows: DataFrame, names: list[str], cuts: dict[str, list[float]]) -> tuple[Condition, int] | None:
    """The condition with the largest gain, and how many good rows it still covers.

    Its threshold lies midway between the nearest values on either side.
    """
    place = lambda n: F.size(F.filter(F.array(*map(F.lit, cuts[n])), lambda t: t < F.col(n))) if cuts[n] else F.lit(0)
    values = F.array(*[F.struct(place(n).alias("bin"), F.col(n).alias("value")) for n in names])
    bins = rows.select("bad", F.posexplode(values).alias("trait", "at")).groupBy("trait", "at.bin")
    table = bins.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good"), F.min("at.value").alias("low"), F.max("at.value").alias("high")).collect()
    best, most = None, 0.0
    for i, name in enumerate(names):
        own = sorted((r for r in table if r.trait == i), key=lambda r: r.bin)
        all_bad, all_good = sum(r.bad for r in own), sum(r.good for r in own)
        bad = good = 0
        for below, after in zip(own, own[1:]):
            bad, good = bad + below.bad, good + below.good
            for above, b, g in ((True, all_bad - bad, all_good - good), (False, bad, good)):
                if all_good and (gain := _gain(b, g, all_bad, all_good)) > most:
                    best, most = (Condition(name, above, (below.high + after.low) / 2), g), gain
    return best


def labelled_counts(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_labelled: int) -> DataFrame:
    """Counts of the labelled documents, of about ``max_labelled`` at most, with ``bad`` where the label is 0."""
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg((F.min(label_col) == 0).alias("bad"))
    share = min(1.0, max_labelled / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most max_labelled ids and flags, so small enough to send to every task.
    return text_counts(docs.select(id_col, text_col).join(F.broadcast(chosen), id_col), text_col).drop(text_col)


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  min_words: int = 50, max_repeated_percent: int = 50, max_labelled: int = 20_000) -> DataFrame:
    """Add text counts, ``base_failed``, ``reason`` and ``kept`` to each document.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than ``max_repeated_percent`` percent of their words in repeated three-word
    sequences.  Others are kept unless a rule learned from ``labels`` (0: bad)
    gives a ``reason``.  The rules are learned from at most about
    ``max_labelled`` labelled documents, those that fail anyway left out.  Null and empty texts fail; every row
    of ``docs`` is judged on its own, whatever its id; columns with the names of
    results are replaced.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))
    rules = learn_rules(labelled_counts(docs, labels, id_col, text_col, label_col, max_labelled).where(~failed), "bad")
    judged = text_counts(docs.drop("base_failed", "reason", "kept"), text_col)
    return judged.withColumn("base_failed", failed).withColumn("reason", rules.reason()).withColumn("kept", ~F.col("base_failed") & F.col("reason").isNull())
