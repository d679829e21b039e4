"""Score texts for toxicity with a weighted finite-state grammar of clauses."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optsense.llm.texts import in_sample
from optsense.session import stored

#: Words, in English, German, French and Spanish, that give an insult or a threat its meaning.
TARGETS = frozenset(("you", "your", "he", "she", "they", "du", "dich", "dir", "ihr", "tu", "toi", "vous", "ti", "usted", "ustedes"))
NEGATIONS = frozenset(("not", "never", "no", "isn't", "aren't", "wasn't", "nicht", "nie", "kein", "keine", "pas", "jamais", "nunca"))
REPORTS = frozenset(("said", "says", "wrote", "called", "claimed", "sagte", "schrieb", "nannte", "dit", "disait", "appelait", "dijo", "escribió", "llamó"))
THREATS = frozenset(("kill", "hurt", "destroy", "strangle", "töten", "umbringen", "tuer", "frapper", "matar", "golpear"))

#: Share of toxic documents among those whose strongest clause has a pattern, before any label.
PRIOR_RATES = {"aimed insult": 0.95, "insult": 0.9, "threat": 0.9, "denied insult": 0.6, "reported insult": 0.6, "none": 0.05}
#: Labelled documents that a prior rate counts for.
PRIOR_WEIGHT = 2.0

_LETTERS = r"[^\W\d_]"
_WORD = re.compile(rf"{_LETTERS}+(?:'{_LETTERS}+)?")
_CLAUSE = re.compile(r"[.!?;:\n]+")
_PREFIXES = range(3, 8)
#: A text is full of words of one start if it has this many of them, and this share of all its words.
_FULL_WORDS, _FULL_SHARE = 2, 0.01


@dataclass(frozen=True)
class Transducer:
    """Rewrites a stream of symbols: ``arcs[state, symbol]`` is the next state and the output.

    A symbol without an arc passes unchanged; it keeps the state, unless ``words`` is above 0 and
    that many symbols have passed since the state was entered.
    """

    arcs: dict[tuple[str, str], tuple[str, str]]
    words: int = 0

    def __call__(self, symbols: Iterable[str]) -> Iterator[str]:
        state, age = "start", 0
        for symbol in symbols:
            following, output = self.arcs.get((state, symbol), (state, symbol))
            age = 0 if following != state or (state, symbol) in self.arcs else age + 1
            state = "start" if self.words and age >= self.words else following
            yield output


#: Composed in this order: each reads what the one before it writes.
GRAMMAR = (
    Transducer({("start", "negation"): ("denied", "word"), ("denied", "insult"): ("denied", "denied insult"),
                ("denied", "threat word"): ("denied", "word")}, words=4),
    Transducer({("start", "report"): ("reported", "word"), ("reported", "insult"): ("reported", "reported insult"),
                ("reported", "threat word"): ("reported", "word")}),
    Transducer({("start", "threat word"): ("threatening", "word"), ("threatening", "target"): ("start", "threat")}, words=4),
    Transducer({("start", "target"): ("aiming", "word"), ("aiming", "insult"): ("aiming", "aimed insult")}, words=6),
)


@dataclass
class ToxicityModel:
    """Starts of insulting words, and how often each clause pattern marks a toxic document.

    Words that start like one of ``families`` are insults only in texts that are full of them.
    """

    insults: list[str] = field(default_factory=list)
    families: list[str] = field(default_factory=list)
    rates: dict[str, float] = field(default_factory=lambda: dict(PRIOR_RATES))

    def __post_init__(self):
        starts = [re.escape(t[:-1]) + rf"(?!{_LETTERS})" if t.endswith("$") else re.escape(t) for t in self.insults]
        self._insult = re.compile(rf"(?<!{_LETTERS})(?:{'|'.join(starts)})") if starts else None
        self._family = re.compile(rf"(?<!{_LETTERS})(?:{'|'.join(map(re.escape, self.families))})") if self.families else None
        self._threat = re.compile(rf"(?<!{_LETTERS})(?:{'|'.join(sorted(THREATS))})(?!{_LETTERS})")

    def _symbol(self, word: str, families: frozenset[str]) -> str:
        if (self._insult and self._insult.match(word)) or (families and not families.isdisjoint(_starts(word))):
            return "insult"
        for symbol, words in (("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS), ("threat word", THREATS)):
            if word in words:
                return symbol
        return "word"

    def patterns(self, text: str | None) -> Counter[str]:
        """Matched clause patterns of a whole text and how often each occurs."""
        found: Counter[str] = Counter()
        text = (text or "").lower()
        families: frozenset[str] = frozenset()
        if self._family and len(self._family.findall(text)) >= _FULL_WORDS:
            families = _full_of(_WORD.findall(text)).intersection(self.families)
        telling = [p for p in (self._insult, self._threat, self._family if families else None) if p and p.search(text)]
        if not telling:
            return found
        for clause in _CLAUSE.split(text):
            if any(p.search(clause) for p in telling):
                symbols: Iterable[str] = (self._symbol(w, families) for w in _WORD.findall(clause))
                for transducer in GRAMMAR:
                    symbols = transducer(symbols)
                found.update(s for s in symbols if s in self.rates)
        return found

    def strongest(self, patterns: Counter[str]) -> str:
        return max(patterns, key=lambda p: (self.rates[p], p), default="none")

    def score(self, text: str | None) -> float:
        """Probability from 0 to 1 that a text is toxic; more matches raise it."""
        patterns = self.patterns(text)
        rate = self.rates[self.strongest(patterns)]
        odds = math.log(rate / (1 - rate)) + 0.5 * math.log(max(1, patterns.total()))
        return 1 / (1 + math.exp(-odds))


def _starts(word: str) -> list[str]:
    return [word[:n] for n in _PREFIXES if len(word) >= n]


def _word_features(word: str) -> list[str]:
    """Starts of a word, and the whole word marked with ``$``."""
    return _starts(word) + [word + "$"] * (len(word) > 2)


def _full_of(words: list[str]) -> frozenset[str]:
    """Starts that many words of a text share."""
    found: Counter[str] = Counter()
    for word, n in Counter(words).items():
        for start in _starts(word):
            found[start] += n
    return frozenset(s for s, n in found.items() if n >= max(_FULL_WORDS, _FULL_SHARE * len(words)))


def _features(text: str) -> set[str]:
    """Features of a text's words, and the starts that it is full of, marked with ``+``."""
    words = _WORD.findall(text.lower())
    return {f for word in set(words) for f in _word_features(word)} | {s + "+" for s in _full_of(words)}


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The features of each word with every place they stand in: the words before and after.

    A start that a text is full of has one place in it, that of its first word.
    """
    for batch in batches:
        found, full = set(), set()
        for text in batch["text"]:
            words = ["", *_WORD.findall(text.lower()), ""]
            open_starts = set(_full_of(words[1:-1]))
            for before, word, after in zip(words, words[1:], words[2:]):
                place = f"{before} {after}"
                found.add((word, place))
                if open_starts:
                    here = open_starts.intersection(_starts(word))
                    full.update((start + "+", place) for start in here)
                    open_starts -= here
        rows = [(_word_features(word), place) for word, place in sorted(found)] + [([f], place) for f, place in sorted(full)]
        yield pd.DataFrame(rows, columns=["features", "place"])


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        by_label = [Counter(), Counter()]
        for text, toxic in zip(batch["text"], batch["toxic"]):
            by_label[int(toxic)].update(_features(text))
        names = list(by_label[0] | by_label[1])
        yield pd.DataFrame({"feature": names, "toxic": [by_label[1][f] for f in names], "clean": [by_label[0][f] for f in names]})


def _shortest(terms: Iterable[str]) -> list[str]:
    """``terms`` without those that another one starts."""
    terms = frozenset(terms)
    return [t for t in sorted(terms, key=lambda t: (len(t), t)) if not any(t[:n] in terms for n in _PREFIXES if n < len(t))]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> ToxicityModel:
    """Learn insulting words and the weights of clause patterns from labelled documents.

    About ``max_labelled`` labels are used, chosen by hashed id, which bounds the fit. A word start
    is taken for an insult if toxic documents have it far too often for chance and clean ones
    hardly ever. A start that clean texts have too still counts in texts that are full of it, if those
    are nearly all toxic. Places with the same neighbouring words count once, so the words of a text that is
    copied often don't pass for insults. Then every labelled document counts towards the rate of its strongest pattern.
    The sampled labels are broadcast, which ``max_labelled`` bounds.
    Null labels, null texts and labels without a document are left out. Without any toxic document
    only the fixed word lists and prior rates work.
    """
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
    sample = stored(
        known.where(in_sample(id_col, known.count(), max_labelled)).groupBy(F.col(id_col).alias("labelled_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic")),
        "labels",
    )
    rows = stored(
        docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "labelled_id").select("text", "toxic"),
        "labelled",
    )
    size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, total = size.get(1, 0), sum(size.values())
    if not toxic or toxic == total:
        return ToxicityModel()
    counts = stored(
        rows.mapInPandas(_count_features, "feature string, toxic long, clean long")
        .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
        "features",
    )
    by_chance = math.log(max(2, counts.where("toxic + clean > 1 and not endswith(feature, '+')").count())) + 2
    evidence = math.log(total / toxic)
    most_clean = F.when(F.col("feature").endswith("+"), 0.1).otherwise(0.02)
    candidates = stored(
        counts.where((F.col("toxic") * evidence >= by_chance) & (F.col("clean") <= most_clean * F.col("toxic"))).select("feature"),
        "insult-candidates",
    )
    terms = [
        r["feature"] for r in
        rows.where("toxic = 1").mapInPandas(_neighbours, "features array<string>, place string")
        .select(F.explode("features").alias("feature"), "place")
        .join(candidates, "feature", "left_semi").distinct()
        .groupBy("feature").count().where(F.col("count") * evidence >= by_chance).collect()
    ]
    insults = _shortest(t for t in terms if not t.endswith("+"))
    families = _shortest([*insults, *(t[:-1] for t in terms if t.endswith("+"))])
    families = [t for t in families if t not in insults]
    shared = rows.sparkSession.sparkContext.broadcast((insults, families))

    @F.pandas_udf("string")
    def strongest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([model.strongest(model.patterns(t)) for t in texts], dtype=object)

    rates = dict(PRIOR_RATES)
    for r in rows.groupBy(strongest("text").alias("pattern")).agg(F.sum("toxic").alias("k"), F.count("*").alias("n")).collect():
        rates[r["pattern"]] = (rates[r["pattern"]] * PRIOR_WEIGHT + r["k"]) / (PRIOR_WEIGHT + r["n"])
    return ToxicityModel(insults, families, rates)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1. Null and empty texts match nothing."""
    shared = docs.sparkSession.sparkContext.broadcast((model.insults, model.families, model.rates))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        grammar = ToxicityModel(*shared.value)
        for texts in batches:
            yield pd.Series([grammar.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))
