"""Quality rules learned as an ordered decision list.

Statistics of each text are computed by built-in functions.  From labelled texts,
sequential covering grows one conjunction of thresholds after another, prunes it
on texts it was not grown on, and removes what it covers.  The result is a Spark
conditional expression that a person can read.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Space, tab and the line breaks, inside a character class.
_GAP = r" \x09-\x0D"
WINDOW = 5


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the text but with its statistics; a null text counts as empty.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters
    of ``#*$%&|<>``; ``n_capitals``, characters A-Z; ``n_dup_lines``, lines with a
    word that equal an earlier line; ``n_repeat_words``, words in five-word
    windows that the text holds more than once, the first time included.
    """
    words, hashes, windows, ordered, places = "_words", "_hashes", "_windows", "_ordered", "_places"
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n", -1), lambda line: line.rlike(f"[^{_GAP}]"))

    def number(column: Column) -> Column:
        return column.cast("long")

    counted = docs.withColumn(words, F.filter(F.split(whole, f"[{_GAP}]+"), lambda word: word != "")).withColumns({
        "n_words": number(F.size(words)), "word_chars": number(F.length(F.array_join(words, ""))),
        "n_symbols": number(F.regexp_count(whole, F.lit(r"[#*$%&|<>]"))),
        "n_capitals": number(F.regexp_count(whole, F.lit("[A-Z]"))),
        "n_dup_lines": number(F.size(lines) - F.size(F.array_distinct(lines))),
        hashes: F.transform(words, lambda word: F.xxhash64(word))}).drop(words, text)
    counted = counted.withColumn(windows, F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda value, place: F.xxhash64(value, *[F.get(hashes, place + step) for step in range(1, WINDOW)]))).drop(hashes)
    # equal windows are neighbours once sorted; most texts have none and skip this
    ordered_windows = F.sort_array(F.transform(windows, lambda value, place: F.struct(value.alias("value"), place.alias("place"))))
    none = F.array().cast("array<struct<value:bigint,place:int>>")
    sorted_rows = counted.withColumn(ordered, F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), ordered_windows).otherwise(none)).drop(windows)
    repeated = sorted_rows.withColumn(places, F.sort_array(F.transform(F.filter(
        ordered, lambda window, rank: (window["value"] == F.get(ordered, rank - 1)["value"])
        | (window["value"] == F.get(ordered, rank + 1)["value"])), lambda window: window["place"]))).drop(ordered)
    fresh = F.transform(places, lambda place, rank: F.least(
        F.lit(WINDOW), F.coalesce(F.get(places, rank + 1) - place, F.lit(WINDOW))))
    return repeated.withColumn("n_repeat_words", F.aggregate(fresh, F.lit(0).cast("long"), lambda total, add: total + add)).drop(places)


#: What the rules may look at, from the statistics.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "dup_lines": "CAST(n_dup_lines AS DOUBLE)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def expression(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]
#: Bins of the features, and counts: bad and good rows to grow on, bad and good rows to prune on.
Cell = tuple[tuple[int, ...], tuple[int, int, int, int]]


def _covered(cells: list[Cell], tests: list[tuple[int, bool, int]]) -> list[Cell]:
    return [cell for cell in cells if all((cell[0][feature] > cut) == above for feature, above, cut in tests)]


def _totals(cells: list[Cell]) -> list[int]:
    return [sum(counts[part] for _, counts in cells) for part in range(4)]


def _grow(cells: list[Cell], sizes: list[int], longest: int) -> list[tuple[int, bool, int]]:
    """Add the condition that gains most information until only bad rows are left."""
    tests: list[tuple[int, bool, int]] = []
    while len(tests) < longest:
        bad, good = _totals(cells)[:2]
        if not bad or not good:
            break
        best, most = None, 0.0
        for feature, size in enumerate(sizes):
            by_bin = [[0, 0] for _ in range(size + 1)]
            for bins, counts in cells:
                by_bin[bins[feature]][0] += counts[0]
                by_bin[bins[feature]][1] += counts[1]
            low_bad = low_good = 0
            for cut in range(size):
                low_bad, low_good = low_bad + by_bin[cut][0], low_good + by_bin[cut][1]
                for above, in_bad, in_good in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                    if in_bad and (gain := in_bad * (log2(in_bad / (in_bad + in_good)) - log2(bad / (bad + good)))) > most:
                        best, most = (feature, above, cut), gain
        if best is None:
            break
        tests.append(best)
        cells = _covered(cells, [best])
    return tests


def _prune(cells: list[Cell], tests: list[tuple[int, bool, int]]) -> tuple[list[tuple[int, bool, int]], float]:
    """The shortest beginning of the conjunction that is worth most on the rows kept for pruning, and its precision there."""
    def worth(end: int) -> tuple[float, int]:
        _, _, bad, good = _totals(_covered(cells, tests[:end]))
        return (bad - good) / max(1, bad + good), -end

    end = max(range(1, len(tests) + 1), key=worth)
    return tests[:end], (worth(end)[0] + 1) / 2


def learn_rules(labelled: DataFrame, bad: str, key: str, cuts: int = 8, longest: int = 4, most_rules: int = 12,
                precision: float = 0.9) -> list[Rule]:
    """Rules that find the rows where ``bad`` is true, from all rows of ``labelled``.

    ``labelled`` has the statistics.  One aggregate counts its rows by feature
    bins, at most ``(cuts + 1) ** len(FEATURES)`` rows however many texts there
    are; covering works on those counts.  A third of the rows, by the hash of
    ``key``, is kept for pruning; rules below ``precision`` there are dropped.
    Without bad or without good rows there are no rules.
    """
    values = labelled.select(*[F.expr(rule).alias(name) for name, rule in FEATURES.items()], F.col(bad).alias("bad"),
                             (F.pmod(F.xxhash64(key), F.lit(3)) == 0).alias("prune")).filter("bad IS NOT NULL")
    shares = [(cut + 0.5) / cuts for cut in range(cuts)]
    by_label = values.groupBy("bad").agg(*[F.percentile_approx(name, shares[::2], 1000).alias(name) for name in FEATURES]).collect()
    edges = {name: sorted({float(value) for row in by_label for value in row[name]}) for name in FEATURES}
    bins = [sum((F.col(name) > edge).cast("int") for edge in edges[name]) if edges[name] else F.lit(0) for name in FEATURES]
    counts = [F.count_if((F.col("bad") == F.lit(is_bad)) & (F.col("prune") == F.lit(part)))
              for part in (False, True) for is_bad in (True, False)]
    rows = values.select("bad", "prune", F.array(*[column.cast("int") for column in bins]).alias("bins")).groupBy("bins").agg(*counts).collect()
    cells: list[Cell] = [(tuple(row[0]), tuple(row[1:])) for row in rows]
    names, rules = list(FEATURES), []
    while len(rules) < most_rules:
        tests = _grow(cells, [len(edges[name]) for name in names], longest)
        if not tests:
            break
        tests, reached = _prune(cells, tests)
        if reached < precision:
            break
        rules.append(tuple(Condition(names[feature], above, edges[names[feature]][cut]) for feature, above, cut in tests))
        hit = {bins for bins, _ in _covered(cells, tests)}
        cells = [cell for cell in cells if cell[0] not in hit]
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The number, from 1, of the first rule that fits a row of statistics; null if none does."""
    chosen = F.lit(None).cast("int")
    for place in reversed(range(len(rules))):
        chosen = F.when(F.expr(" AND ".join(condition.expression() for condition in rules[place])), place + 1).otherwise(chosen)
    return chosen
