"""Quality rules that people can read, learned from labelled text statistics.

A decision list is an ordered list of rules, each a conjunction of thresholds on
statistics; the first rule that fits rejects the document.  Sequential covering
learns them: grow a rule condition by condition on part of the labelled texts,
prune it on the others, take away what it covers, and go on.  The list becomes
one ordered ``CASE WHEN`` expression that Spark runs on the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlake.llm.rows import add_columns, by_row, labelled_texts

SYMBOLS = b"#*$%&|<>"
SPACES = " \t\n\v\f\r"
#: Counts of each text, and the ratios that rules may test.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_twin_words")
RATIOS = {
    "word_length": ("word_chars", "n_words"), "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_share": ("n_repeat_words", "n_words"), "upper_share": ("n_upper", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"), "twin_share": ("n_twin_words", "n_words"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


@dataclass(frozen=True)
class Condition:
    """``ratio >= threshold``, or ``ratio < threshold`` when ``below``."""

    ratio: str
    below: bool
    threshold: float


Rule = tuple[Condition, ...]


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found at least twice in the text."""
    if len(words) < 4:
        return 0
    ids: dict[bytes, int] = {}
    number = np.array([ids.setdefault(word, len(ids)) for word in words], np.int64)
    pairs = np.unique(number[:-1] * len(ids) + number[1:], return_inverse=True)[1]
    _, window, times = np.unique(pairs[:-1] * len(ids) + number[2:], return_inverse=True, return_counts=True)
    again = times[window] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:shift + len(again)] |= again
    return int(covered.sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The COUNTS of a whole text; null has no words.

    Words are runs without ASCII white space, symbols are ``#*$%&|<>``, a
    duplicate line has a word and equals an earlier line.
    """
    text = text or ""
    raw = text.encode()
    words = raw.split()
    seen, twice = set(), 0
    for line in raw.split(b"\n"):
        if line in seen:
            twice += bool(line.split())
        seen.add(line)
    upper = len(raw) - len(raw.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    return (len(words), len(text) - sum(map(text.count, SPACES)), len(raw) - len(raw.translate(None, SYMBOLS)),
            twice, repeated_words(words), upper, raw.count(b"!"), sum(map(bytes.__eq__, words, words[1:])))


def ratios(counts: np.ndarray) -> dict[str, np.ndarray]:
    column = dict(zip(COUNTS, np.asarray(counts, float).reshape(-1, len(COUNTS)).T))
    return {name: column[top] / np.maximum(column[base], 1) for name, (top, base) in RATIOS.items()}


def covers(rule: Rule, values: dict[str, np.ndarray]) -> np.ndarray:
    fits = np.ones(len(next(iter(values.values()))), bool)
    for condition in rule:
        fits &= (values[condition.ratio] < condition.threshold) == condition.below
    return fits


def grow(values: dict[str, np.ndarray], bad: np.ndarray, most: int = 4, cuts: int = 64) -> Rule:
    """Add the condition with the largest information gain until no good text is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (inside & ~bad).any() and (inside & bad).any():
        p, n = (inside & bad).sum(), (inside & ~bad).sum()
        best, gain = None, 1e-9
        for name, value in values.items():
            edges = np.unique(np.quantile(value[inside & bad], np.linspace(0, 1, cuts)))
            for threshold in edges:
                for below in (False, True):
                    fits = inside & ((value < threshold) == below)
                    p1, n1 = (fits & bad).sum(), (fits & ~bad).sum()
                    won = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if won > gain:
                        best, gain = Condition(name, below, float(threshold)), won
        if best is None:
            break
        rule += (best,)
        inside &= covers((best,), values)
    return rule


def worth(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> float:
    """Bad minus good texts among those covered, from -1 to 1."""
    fits = covers(rule, values)
    return ((fits & bad).sum() - (fits & ~bad).sum()) / max(1, fits.sum())


def prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Drop last conditions as long as the rule is worth more on texts it was not grown on."""
    return max((rule[:size] for size in range(1, len(rule) + 1)), key=lambda part: (worth(part, values, bad), len(part)))


def learn_rules(counts: np.ndarray, good: np.ndarray, most: int = 12, least_worth: float = 0.6) -> list[Rule]:
    """An ordered list of at most ``most`` rules that reject bad texts.

    Two thirds of the texts grow each rule and one third prunes and judges it;
    learning ends with the first rule worth less than ``least_worth``.
    """
    values, bad = ratios(counts), np.asarray(good) == 0
    judge = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    rules: list[Rule] = []
    while len(rules) < most and (left & bad & ~judge).any() and (left & bad & judge).any():
        part = lambda rows: ({name: value[rows] for name, value in values.items()}, bad[rows])
        rule = grow(*part(left & ~judge))
        if not rule:
            break
        rule = prune(rule, *part(left & judge))
        if worth(rule, *part(left & judge)) < least_worth:
            break
        rules.append(rule)
        left &= ~covers(rule, values)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one ordered Spark expression over COUNTS: false where a rule rejects."""
    def test(condition: Condition) -> Column:
        top, base = RATIOS[condition.ratio]
        value = F.col(top) / F.greatest(F.col(base), F.lit(1))
        return value < condition.threshold if condition.below else value >= condition.threshold

    expression = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        fits = F.lit(True)
        for condition in rule:
            fits = fits & test(condition)
        expression = expression.when(fits, F.lit(False))
    return expression.otherwise(F.lit(True))


def describe(rules: list[Rule]) -> list[str]:
    """The rules in words."""
    return [" and ".join(f"{c.ratio} {'<' if c.below else '>='} {c.threshold:.4g}" for c in rule) for rule in rules]


def document_statistics(documents: DataFrame) -> DataFrame:
    """doc_id and the COUNTS of every row's whole text; repeated rows stay."""
    return add_columns(documents, lambda: by_row(statistics), ", ".join(f"{name} long" for name in COUNTS))


def train(documents: DataFrame, labels: DataFrame, learn: Column, per_class: int = 4000) -> list[Rule]:
    """Learn the list from about ``per_class`` labelled documents of either class."""
    texts, good = labelled_texts(documents, labels, "quality", learn, per_class, max_chars=50_000)
    return learn_rules(np.array([*map(statistics, texts)]), good) if texts else []
