"""Toxicity scoring with a weighted finite-state grammar over clauses.

A lexicon turns the words of a clause into symbols, insults into weighted ones. Four
small transducers, for negation, reported speech, targets and threats, each read
what the one before it wrote. They are composed into a single table, which scores
a clause in one pass: an insult aimed at someone counts more, a negated or
reported one less, and a threat needs a target. Insult stems are learned from
labelled documents; the built-in words cover what those do not show.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Insults known without labels; a stem matches every word that begins with it.
INSULTS = "idiot moron loser scum worthless pathetic stupid disgusting imbecile dumbass bastard".split()
#: Words that make a clause a threat when it names a target.
THREATS = "kill hurt destroy strangle stab shoot töten umbringen tuer frapper matar golpear".split()
TARGETS = "you your yours he she him her they them du dich ihr euch sie tu te toi vous il elle usted tú ellos ella".split()
NEGATIONS = "not never no isn't aren't don't nicht kein keine nie pas jamais nunca jamás".split()
REPORTS = "said says wrote called quoted sagte schrieb nannte disait écrit dijo escribió".split()

DEFAULT_WEIGHT = 4.0
#: Words after which a negation no longer holds.
NEGATION_REACH = 2
#: What the transducers read and write. An insult whose factor is settled becomes SETTLED,
#: and a threat that has found its target MENACE.
SYMBOLS = OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, SETTLED, MENACE = "other insult threat target negation report settled menace".split()

#: (state, symbol read) -> (next state, symbol written, factor). Every transducer starts
#: in state 0; where it has no entry it stays in its state and passes the symbol on.
Transducer = dict[tuple[int, str], tuple[int, str, float]]


def negation_rule(reach: int) -> Transducer:
    """Weakens insults and voids threats in the ``reach`` words after a negation.
    The state is the number of words for which the negation still holds."""
    rule: Transducer = {(left, NEGATION): (reach, NEGATION, 1.0) for left in range(reach + 1)}
    for left in range(1, reach + 1):
        rule |= {(left, symbol): (left - 1, symbol, 1.0) for symbol in (OTHER, TARGET, REPORT)}
        rule |= {(left, INSULT): (left - 1, SETTLED, 0.25), (left, THREAT): (left - 1, OTHER, 1.0)}
    return rule


#: After a reporting verb, insults are weaker and threats are somebody else's.
REPORT_RULE: Transducer = {(0, REPORT): (1, REPORT, 1.0), (1, INSULT): (1, SETTLED, 0.5), (1, THREAT): (1, OTHER, 1.0)}
#: After a target, insults are stronger.
TARGET_RULE: Transducer = {(0, TARGET): (1, TARGET, 1.0), (1, INSULT): (1, SETTLED, 1.25)}
#: A threat and a target, in either order, are a menace.
THREAT_RULE: Transducer = {
    (0, THREAT): (1, THREAT, 1.0),
    (0, TARGET): (2, TARGET, 1.0),
    (1, TARGET): (3, MENACE, 1.0),
    (2, THREAT): (3, MENACE, 1.0),
}


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The transducer that gives what ``first`` writes to ``second``; factors multiply."""
    numbers, reached, table = {(0, 0): 0}, [(0, 0)], {}
    for left, right in reached:
        for symbol in SYMBOLS:
            a, passed, x = first.get((left, symbol), (left, symbol, 1.0))
            b, written, y = second.get((right, passed), (right, passed, 1.0))
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                reached.append((a, b))
            table[numbers[left, right], symbol] = numbers[a, b], written, x * y
    return table


CLAUSE_RULE = reduce(compose, (negation_rule(NEGATION_REACH), REPORT_RULE, TARGET_RULE, THREAT_RULE))

#: Beginnings of words that can become insult stems; whole words can at any length.
_STEM_LENGTHS = range(3, 13)
_WORD = re.compile(r"[^\W_]+(?:'[^\W_]+)?")
_CLAUSE_END = re.compile(r"[.!?;:,\n]")


class Grammar:
    """The lexicon in front of the clause rule. ``insults`` maps stems to weights; a stem that ends in $ is a whole word."""

    def __init__(self, insults: dict[str, float], prior: float):
        self.prior = prior
        self.insults = insults
        self.longest = max(map(len, insults), default=0)
        self.symbols = {w: s for s, words in ((THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS)) for w in words}
        stems = sorted({*insults, *(f"{word}$" for word in THREATS)}, key=len, reverse=True)
        self._hit = re.compile(r"(?<![^\W_])(?:%s)" % "|".join(re.escape(s[:-1]) + r"(?![^\W_])" if s[-1] == "$" else re.escape(s) for s in stems))

    def weight(self, word: str) -> float:
        """Weight of the heaviest insult stem that ``word`` matches, else 0."""
        marked = f"{word}$"
        return max((self.insults.get(marked[:k], 0.0) for k in range(1, min(len(marked), self.longest) + 1)), default=0.0)

    def clause_score(self, words: list[str]) -> float:
        """The weight of the worst insult or threat in the words of one clause."""
        state, worst = 0, 0.0
        for word in words:
            # A word can be an insult and have another role too.
            worst = max(worst, self.weight(word) * CLAUSE_RULE[state, INSULT][2])
            state, written, _ = CLAUSE_RULE[state, self.symbols.get(word, OTHER)]
            if written == MENACE:
                worst = max(worst, DEFAULT_WEIGHT)
        return worst

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic: prior log odds plus the scores of its clauses."""
        text, total, done = (text or "").lower(), self.prior, 0
        for hit in self._hit.finditer(text):
            if hit.start() < done:
                continue
            first = hit.start() - len(_CLAUSE_END.split(text[done : hit.start()])[-1])
            end = _CLAUSE_END.search(text, hit.end())
            done = end.start() if end else len(text)
            total += self.clause_score(_WORD.findall(text, first, done))
        return float(1 / (1 + np.exp(-min(total, 30.0))))


def stems_of(text: str | None) -> set[str]:
    """The words of a text, with $ after their ends, and their beginnings of 3 to 12 characters."""
    words = {f"{word}$" for word in _WORD.findall((text or "").lower())}
    return {word for word in words if len(word) > 3} | {word[:k] for word in words for k in _STEM_LENGTHS if k <= len(word)}


def choose_stems(counts: dict[str, tuple[int, int]], toxic: int, clean: int, least_share: float = 0.02, precision: float = 0.998) -> dict[str, float]:
    """Insult stems and their log odds, from (toxic, clean) document counts per stem.

    A stem must occur in at least three and ``least_share`` of the toxic documents
    and hardly in clean ones. Of nested stems that say the same, the longest is taken.
    """
    rate = lambda stem: counts[stem][0] / max(toxic, 1) / (counts[stem][0] / max(toxic, 1) + counts[stem][1] / max(clean, 1))
    good = {s for s, (bad, _) in counts.items() if bad >= max(3, least_share * toxic) and rate(s) >= precision}
    same = {s[:-1] for s in good if s[:-1] in good and counts[s][0] >= 0.95 * counts[s[:-1]][0]}
    kept: dict[str, float] = {}
    for stem in sorted(good - same, key=len):
        if not any(stem[:k] in kept for k in range(1, len(stem))):
            bad, fine = counts[stem]
            kept[stem] = float(np.log((bad + 0.5) / (toxic + 1)) - np.log((fine + 0.5) / (clean + 1)))
    return kept


def learn_grammar(labelled: DataFrame) -> Grammar:
    """Learn insult stems from ``labelled`` (text, toxic 0 or 1), a bounded sample of documents.

    Equal texts count once, so a text with many copies teaches no more than another.
    """
    texts = labelled.where("text is not null and toxic is not null").select("text", "toxic").distinct()
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)

    def count(wanted: set[str] | None):
        def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: dict[str, int] = {}
            for part in parts:
                for text in part["text"]:
                    for stem in stems_of(text) if wanted is None else stems_of(text) & wanted:
                        found[stem] = found.get(stem, 0) + 1
            if found:
                yield pd.DataFrame({"stem": list(found), "n": list(found.values())})

        return run

    frequent = (
        texts.where("toxic = 1").select("text").mapInPandas(count(None), "stem string, n long")
        .groupBy("stem").agg(F.sum("n").alias("n")).where(F.col("n") >= max(3, 0.02 * toxic))
    )
    bad = {row["stem"]: row["n"] for row in frequent.collect()}  # stems of at least a fiftieth of a bounded sample
    fine = texts.where("toxic = 0").select("text").mapInPandas(count(set(bad)), "stem string, n long").groupBy("stem").agg(F.sum("n").alias("n"))
    good = {row["stem"]: row["n"] for row in fine.collect()}
    learned = choose_stems({stem: (n, good.get(stem, 0)) for stem, n in bad.items()}, toxic, clean)
    known = {stem: DEFAULT_WEIGHT for stem in INSULTS}
    prior = float(np.clip(np.log((toxic + 1) / (clean + 1)), -3, -1))
    return Grammar(known | learned, prior)


def toxicity(text: Column, grammar: Grammar) -> Column:
    """Toxicity of a text from 0 to 1; null and empty texts get the prior of a clean one."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(grammar.score).astype("float64")

    return score(text)
