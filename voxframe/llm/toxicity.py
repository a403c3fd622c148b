"""Toxicity scores from a lexicon that also catches misspelled terms.

The terms form a trie. Intersecting it with Levenshtein automata gives one
deterministic automaton that accepts every term and every misspelling one edit
away: a letter added, left out or replaced, or two neighbours swapped. It runs over all words of many texts at once. Around each find a context
window tells quotation and reporting from direct abuse. A logistic model,
fitted on labelled documents, weighs the finds.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxframe.operators._shipping import ship_by_value
from voxframe.session import run_folder

#: Upper bound (in expectation) on the labelled documents that lexicon and weights are fitted on.
MAX_FIT_DOCS = 20_000
STEM_LETTERS = (4, 5, 6)
#: Terms of at least this length may be misspelled by one edit.
MIN_FUZZY_LETTERS = 5
CONTEXT = 48
#: Scripts written without spaces: a term may begin at any letter, and runs of so many letters are learned.
UNSPACED = "\\p{IsHan}\\p{IsHiragana}\\p{IsKatakana}"
UNSPACED_CODES = (0x3040, 0xA000)
UNSPACED_LETTERS = (2, 3)

#: Digits that stand in for letters in disguised spellings.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
OPENING, CLOSING = "\"“„«‘", "\"”“»’"
REPORTING = ("said", "says", "called", "wrote", "word", "term", "quote", "sagte", "nannte", "wort",
             "dit", "mot", "dijo", "palabra")
ADDRESSING = ("you", "your", "du", "dich", "dein", "ihr", "tu", "toi", "vous", "eres", "usted")

_SEPARATOR, _OTHER, _FIRST_LETTER = 0, 1, 2
_DEAD, _START = 0, 1
_LETTERS = np.array([chr(c).isalpha() for c in range(0x10000)])


@dataclass(frozen=True)
class Term:
    """A lexicon entry: a whole word, or a stem that any ending may follow."""

    text: str
    is_stem: bool = False

    @property
    def edits(self) -> int:
        return int(not self.is_stem and len(self.text) >= MIN_FUZZY_LETTERS)


class Automaton:
    """Deterministic automaton of all terms with their allowed edits.

    ``table[state, letter class]`` is the next state, or a negative number
    for a find: ``-1 - (2 * term number + edits)``.
    """

    def __init__(self, terms: list[Term]):
        self.terms = terms
        letters = sorted({c for t in terms for c in t.text})
        self.classes = {c: _FIRST_LETTER + k for k, c in enumerate(letters)}
        children, ends, stems, budget = [{}], defaultdict(list), {}, [0]
        for number, term in enumerate(terms):
            node = 0
            budget[0] = max(budget[0], term.edits)
            for c in term.text:
                if self.classes[c] not in children[node]:
                    children[node][self.classes[c]] = len(children)
                    children.append({})
                    budget.append(0)
                node = children[node][self.classes[c]]
                budget[node] = max(budget[node], term.edits)
            if term.is_stem:
                stems[node] = number
            else:
                ends[node].append(number)

        def close(places: set[tuple[int, int]]) -> frozenset:
            """Adds places reached by leaving out a letter; drops those that a place without edits makes useless."""
            skipped = {(child, 1) for node, edits in places if not edits
                       for child in children[node].values() if budget[child]}
            return frozenset(p for p in places | skipped if p[1] == 0 or (p[0], 0) not in places)

        def step(places: frozenset, letter: int) -> set[tuple[int, int]]:
            out = set()
            for node, edits in places:
                if edits > 1:  # Of two swapped letters the second was read; the first must follow.
                    if letter == edits:
                        out.add((node, 1))
                    continue
                if letter in children[node]:
                    out.add((children[node][letter], edits))
                if not edits and budget[node]:
                    out.add((node, 1))
                    out |= {(child, 1) for child in children[node].values() if budget[child]}
                    out |= {(children[child][letter], skipped) for skipped, child in children[node].items()
                            if letter != skipped and letter in children[child] and budget[children[child][letter]]}
            return out

        numbers, rows, queue = {frozenset(): _DEAD, close({(0, 0)}): _START}, [], [frozenset(), close({(0, 0)})]
        while len(rows) < len(queue):
            places = queue[len(rows)]
            found = [2 * number + edits for node, edits in places for number in ends[node]
                     if edits <= terms[number].edits]
            row = [-1 - min(found, key=lambda f: (f & 1, f)) if found else _DEAD]
            for letter in range(_OTHER, _FIRST_LETTER + len(letters)):
                after = step(places, letter)
                stem = next((stems[node] for node, edits in sorted(after) if not edits and node in stems), None)
                if stem is not None:
                    row.append(-1 - 2 * stem)
                    continue
                after = close(after)
                if after not in numbers:
                    numbers[after] = len(queue)
                    queue.append(after)
                row.append(numbers[after])
            rows.append(row)
        self.table = np.array(rows, np.int32)

    def letter_classes(self) -> np.ndarray:
        """Class of every code point of the basic plane; any higher one counts as a foreign letter."""
        out = np.where(_LETTERS, _OTHER, _SEPARATOR).astype(np.int32)
        for c, number in self.classes.items():
            if ord(c) < len(out):
                out[ord(c)] = number
        for digit, letter in LOOKALIKES.items():
            out[ord(digit)] = self.classes.get(letter, _OTHER)
        return out

    def find(self, classes: np.ndarray, unspaced: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, term number and edits of every find. All words advance letter by letter together.

        ``unspaced`` marks letters that start a word wherever they stand.
        """
        begins = classes[:-1] == _SEPARATOR
        if unspaced is not None:
            begins |= unspaced[1:]
        at = np.flatnonzero((classes[1:] != _SEPARATOR) & begins) + 1
        start, state, found = at, np.full(len(at), _START, np.int32), []
        while len(at):
            state = self.table[state, classes[at]]
            hit = state < 0
            if hit.any():
                found.append((start[hit], -1 - state[hit]))
            live = state > _DEAD
            start, state, at = start[live], state[live], at[live] + 1
        if not found:
            return (np.empty(0, np.int64),) * 3
        start, code = map(np.concatenate, zip(*found))
        order = np.argsort(start)
        return start[order], code[order] // 2, code[order] % 2


@dataclass(frozen=True)
class Finds:
    """Counts of one text: exact and misspelled finds, and how many are quoted or aimed at the reader."""

    exact: int = 0
    misspelled: int = 0
    quoted: int = 0
    addressed: int = 0

    def features(self) -> list[float]:
        return [1.0, *np.log1p([self.exact, self.misspelled, self.quoted, self.addressed])]


def _context(text: str, start: int) -> tuple[bool, bool]:
    """Whether a find is quoted or reported, and whether it addresses the reader."""
    before, after = text[max(0, start - CONTEXT):start], text[start:start + CONTEXT]
    near = set("".join(c if c.isalpha() else " " for c in before + after).split())
    inside = any(c in before for c in OPENING) and any(c in after for c in CLOSING)
    return inside or not near.isdisjoint(REPORTING), not near.isdisjoint(ADDRESSING)


def count_finds(texts: list[str | None], automaton: Automaton, block_chars: int = 1 << 20) -> list[Finds]:
    """The finds of each text; texts are scanned together in blocks."""
    table, out, block, held = automaton.letter_classes(), [], [], 0

    def scan(block: list[str]) -> None:
        joined = "\n" + "\n".join(block) + "\n"
        codes = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
        classes = np.where(codes < len(table), table[np.minimum(codes, len(table) - 1)], _OTHER)
        starts = np.cumsum([1] + [len(t) + 1 for t in block])
        counts = np.zeros((len(block), 4), np.int64)
        place, _, edits = automaton.find(classes, (codes >= UNSPACED_CODES[0]) & (codes < UNSPACED_CODES[1]))
        owner = np.searchsorted(starts, place, side="right") - 1
        for p, row, e in zip(place.tolist(), owner.tolist(), edits.tolist()):
            quoted, addressed = _context(block[row], p - int(starts[row]))
            counts[row] += (not e, e, quoted, addressed)
        out.extend(Finds(*row) for row in counts.tolist())

    for text in texts:
        block.append((text or "").lower())
        held += len(block[-1])
        if held >= block_chars:
            scan(block)
            block, held = [], 0
    if block:
        scan(block)
    return out


def learn_lexicon(labelled: DataFrame) -> list[Term]:
    """Terms that set toxic texts apart, from rows (text, label) with label 0 or 1.

    Forms are whole words, word beginnings, and short runs of letters in scripts
    written without spaces. One counts when at least three
    toxic texts (and one in a hundred) hold it and its share among clean texts
    is below a tenth of that. A word is preferred to its beginning when it
    explains most of the beginning's finds. Long words also stay beside their
    beginning, so that their misspellings are found; short ones are exact.
    """
    word = F.array_distinct(F.filter(F.split(F.lower("text"), "[^\\p{L}]+"), lambda w: w != ""))
    longer = F.filter("words", lambda w: F.length(w) >= STEM_LETTERS[0])

    def beginnings(n: int) -> Column:
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, n), F.lit("*")))

    stems = [beginnings(n) for n in STEM_LETTERS]
    stems += [F.transform(F.regexp_extract_all("text", F.lit(f"(?=([{UNSPACED}]{{{n}}}))"), F.lit(1)),
                          lambda run: F.concat(run, F.lit("*"))) for n in UNSPACED_LETTERS]
    # Written, so that repeated texts are looked for once.
    folder = run_folder(labelled.sparkSession, "toxicity_lexicon")
    labelled.distinct().write.parquet(f"{folder}/texts")
    texts = labelled.sparkSession.read.parquet(f"{folder}/texts")
    forms = (texts.select("label", "text", word.alias("words"))
             .select("label", F.explode(F.array_distinct(F.concat("words", *stems))).alias("form")))
    sizes = {r["label"]: r["n"] for r in texts.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), max(1, sizes.get(0, 0))
    frequent = (forms.where("label = 1").groupBy("form").agg(F.count(F.lit(1)).alias("toxic"))
                .where(F.col("toxic") >= max(3, toxic // 100)))
    # Each is in a hundredth of the toxic texts, so there are at most a hundred times as many as in one text.
    among_clean = forms.where("label = 0").join(F.broadcast(frequent), "form", "left_semi").groupBy("form").agg(
        F.count(F.lit(1)).alias("clean"))
    telling = (frequent.join(among_clean, "form", "left").na.fill(0, ["clean"])
               .where(F.col("clean") / clean * 10 <= F.col("toxic") / max(1, toxic))
               .orderBy(F.desc("toxic"), "form").collect())
    counts = {r["form"]: r["toxic"] for r in telling}
    words = [f for f in counts if not f.endswith("*")]
    terms: list[Term] = []
    for stem in sorted((f for f in counts if f.endswith("*")), key=lambda f: (len(f), f)):
        root = stem[:-1]
        if any(t.is_stem and root.startswith(t.text) for t in terms):
            continue
        whole = [w for w in words if w.startswith(root) and counts[w] >= 0.8 * counts[stem]]
        terms.append(Term(max(whole, key=lambda w: (counts[w], w))) if whole else Term(root, True))
    terms += [Term(w) for w in words if Term(w).edits or not any(t.is_stem and w.startswith(t.text) for t in terms)]
    return sorted(set(terms), key=lambda t: (t.text, t.is_stem))


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 0.1, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (p - labels) + ridge * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + ridge * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class Model:
    terms: tuple[Term, ...]
    weights: tuple[float, ...]


def learn(df: DataFrame, text_col: str = "text", label_col: str = "toxic", max_docs: int = MAX_FIT_DOCS) -> Model:
    """Lexicon and weights from labelled rows; rows with a null text or label teach nothing.

    When more than ``max_docs`` rows are labelled, a share of them picked by a
    hash of the text is used. Without any labelled row every score is 0.
    """
    ship_by_value()
    rows = (df.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("label"))
            .where("text is not null and label in (0, 1)"))
    n = rows.count()
    if not n:
        return Model((), (-30.0, 0, 0, 0, 0))
    if n > max_docs:
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(max_docs / n * 1_000_000))
    terms = learn_lexicon(rows)
    counted = rows.select("label", _finds(F.col("text"), terms).alias("f")).groupBy("label", "f").count().collect()
    features = np.array([Finds(*r["f"]).features() for r in counted])
    weight = np.array([r["count"] for r in counted])
    labels = np.array([r["label"] for r in counted])
    return Model(tuple(terms), tuple(fit_weights(np.repeat(features, weight, axis=0),
                                                 np.repeat(labels, weight)).tolist()))


def _finds(text: Column, terms: list[Term]) -> Column:
    automaton = Automaton(list(terms))

    def count(column: pa.Array) -> pa.Array:
        rows = count_finds(column.to_pylist(), automaton)
        names = ["exact", "misspelled", "quoted", "addressed"]
        return pa.StructArray.from_arrays([pa.array([getattr(r, n) for r in rows], pa.int64()) for n in names],
                                          names=names)

    return F.arrow_udf(count, "exact long, misspelled long, quoted long, addressed long").asNondeterministic()(text)


def with_toxicity(df: DataFrame, model: Model, keep: list[Column | str], text_col: str = "text") -> DataFrame:
    """``keep``, the counts of finds, and ``score``: the probability that a text is toxic.

    Null and empty texts have no finds and get the score of a text without any.
    """
    ship_by_value()
    found = df.select(F.struct(*keep).alias("_row"), _finds(F.col(text_col), list(model.terms)).alias("_f"))
    names = ["exact", "misspelled", "quoted", "addressed"]
    total = F.lit(model.weights[0])
    for name, weight in zip(names, model.weights[1:]):
        total = total + F.log1p(F.col(f"_f.{name}")) * F.lit(weight)
    return found.select("_row.*", (1 / (1 + F.exp(-total))).alias("score"), "_f.*")
