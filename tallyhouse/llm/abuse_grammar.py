"""Grammar for detecting abusive clauses, built from word classes and five composed weighted transducers.

`you are an idiot` and `I will hurt you` score high. `you are not an idiot`, `the frost will kill the roses` and
`he said "you idiot"` use similar vocabulary but score low.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple

import ahocorasick

from tallyhouse.llm.transducers import Arc, Transducer

# Vocabulary for each word class, in English, German, French and Spanish.
WORD_CLASSES = {
    "slur": """idiot idiots moron morons imbecile stupid dumb loser losers pathetic worthless disgusting scum trash
        clown jerk bastard asshole bitch cretin vermin
        dummkopf trottel depp abschaum versager arschloch
        imbécile crétin connard abruti ordure salaud
        idiota imbécil estúpido estúpida gilipollas escoria""",
    "violence": """kill murder hurt stab shoot strangle beat punch burn destroy
        töten umbringen erschießen verprügeln
        tuer frapper égorger
        matar golpear apuñalar""",
    "intent": "will shall gonna going should deserve deserves i'll we'll werde werden vais allons voy vamos",
    "target": """you your yourself you're he she him her they them he's she's they're
        du dich dir euch
        tu te toi vous
        tú eres usted ustedes""",
    "negation": """not never no nobody isn't aren't wasn't weren't ain't don't doesn't didn't won't wouldn't
        nicht nie niemals kein keine
        pas jamais
        nunca jamás""",
    "report": """said says wrote writes called calls claimed shouted yelled quoted reported testified
        sagte schrieb nannte
        dit écrit déclaré
        dijo escribió llamó""",
    "booster": "very so such really total totally complete completely utter absolute fucking sehr très muy",
    "link": """a an the is are was were am be to ever just all
        bist ist seid ein eine
        es est êtes un une
        una""",
    "quote": '" “ ” „ « »',
}

UNTARGETED_WEIGHT = 0.5
BOOSTED_WEIGHT = 1.5
THREAT_WEIGHT = 1.5
NEGATED_WEIGHT = 0.1
REPORTED_SPEECH_WEIGHT = 0.2

MATCH_KINDS = ("insult", "threat")
STEM_LENGTHS = range(4, 8)

_WORD_TO_CLASS = {
    word: name for name, words in WORD_CLASSES.items() for word in words.split()
}
_CLAUSE_PATTERN = re.compile(r"[^.!?;\n]+")
_TOKEN_PATTERN = re.compile(r"\w+(?:'\w+)?|[\"“”„«»]")


def _insult_arc(is_boosted: bool, symbol: str) -> Arc:
    """Emit `insult` for the pattern `booster? link* slur`."""
    if symbol == "slur":
        return False, "insult", BOOSTED_WEIGHT if is_boosted else 1.0
    return symbol == "booster" or (is_boosted and symbol == "link"), symbol, 1.0


def _threat_arc(seen: frozenset[str], symbol: str) -> Arc:
    """Emit `threat` for intent followed by violence and target in any order, skipping links, boosters and negations."""
    if symbol == "intent":
        return frozenset({symbol}), symbol, 1.0
    if symbol in ("violence", "target") and seen:
        seen |= {symbol}
        return (
            (frozenset(), "threat", THREAT_WEIGHT)
            if len(seen) == 3
            else (seen, symbol, 1.0)
        )
    return (
        seen if symbol in ("link", "booster", "negation") else frozenset(),
        symbol,
        1.0,
    )


def _target_arc(last: str, symbol: str) -> Arc:
    """Mark a clause as targeted once it contains a threat, or a target adjacent to an insult."""
    if last == "aimed" or symbol == "threat" or {last, symbol} == {"target", "insult"}:
        return "aimed", symbol, 1.0
    if symbol in ("link", "booster", "negation"):
        return last, symbol, 1.0
    return symbol if symbol in ("target", "insult") else "other", symbol, 1.0


def _negation_arc(is_negated: bool, symbol: str) -> Arc:
    """Downweight the first match after a negation, unless an out-of-vocabulary word comes between them."""
    if symbol in MATCH_KINDS:
        return False, symbol, NEGATED_WEIGHT if is_negated else 1.0
    return symbol == "negation" or (is_negated and symbol != "other"), symbol, 1.0


def _reported_speech_arc(voice: str, symbol: str) -> Arc:
    """Downweight matches after a reporting verb, up to the next out-of-vocabulary word or the end of its quotation."""
    weight = REPORTED_SPEECH_WEIGHT if voice != "own" and symbol in MATCH_KINDS else 1.0
    if voice == "quoted":
        return "own" if symbol == "quote" else voice, symbol, weight
    if voice == "reported" and symbol == "quote":
        return "quoted", symbol, weight
    return {"report": "reported", "other": "own"}.get(symbol, voice), symbol, weight


GRAMMAR = (
    Transducer(False, _insult_arc)
    @ Transducer(frozenset(), _threat_arc)
    @ Transducer(
        "other", _target_arc, lambda last: 1.0 if last == "aimed" else UNTARGETED_WEIGHT
    )
    @ Transducer(False, _negation_arc)
    @ Transducer("own", _reported_speech_arc)
).tabulate([*WORD_CLASSES, "other"])


class Clause(NamedTuple):
    """A matched clause with its code point range [`start`, `end`), most severe match `kind`, and weight."""

    start: int
    end: int
    kind: str
    weight: float


def tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_normalize_text(text))


def _normalize_text(text: str) -> str:
    return text.lower().replace("’", "'")


def entries_for(word: str) -> list[str]:
    """Return the lexicon entries that could match a word: the word itself and its stems, such as `idiot*`."""
    if _WORD_TO_CLASS.get(word, "slur") != "slur":
        return []
    return [
        word,
        *[f"{word[:length]}*" for length in STEM_LENGTHS if length < len(word)],
    ]


class ClauseMatcher:
    """Matches text against the grammar. `slurs` extends the built-in lexicon with weighted words and stems."""

    def __init__(self, slurs: Mapping[str, float]):
        self._slurs = dict.fromkeys(WORD_CLASSES["slur"].split(), 1.0) | dict(slurs)
        # Prefilter: every match must contain at least one of these substrings.
        self._roots = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in [*self._slurs, *WORD_CLASSES["violence"].split()]:
            self._roots.add_word(entry.rstrip("*"))
        self._roots.make_automaton()
        self._classify = lru_cache(maxsize=1 << 16)(self._class_and_weight)

    def scan(self, text: str) -> tuple[list[Clause], int]:
        """Return the matched clauses and token count. The grammar only runs on clauses that pass the prefilter."""
        normalized = _normalize_text("\n".join(_CLAUSE_PATTERN.findall(text)))
        candidates = dict(self._lines_with_a_root(normalized))
        clauses = []
        for index, clause in enumerate(
            _CLAUSE_PATTERN.finditer(text) if candidates else ()
        ):
            if index in candidates:
                clauses.extend(
                    self._match(
                        _TOKEN_PATTERN.findall(candidates[index]), *clause.span()
                    )
                )
        return clauses, len(_TOKEN_PATTERN.findall(normalized))

    def _lines_with_a_root(self, text: str) -> Iterator[tuple[int, str]]:
        line_index, end = 0, 0
        for position, _ in self._roots.iter(text):
            if position >= end:
                line_index += text.count("\n", end, position)
                line = _CLAUSE_PATTERN.match(text, text.rfind("\n", 0, position) + 1)
                end = line.end()
                yield line_index, line[0]

    def _match(self, tokens: list[str], start: int, end: int) -> Iterator[Clause]:
        classes = list(map(self._classify, tokens))
        path, final_weight = GRAMMAR.run(symbol for symbol, _ in classes)
        matches = [
            (kind, weight * severity)
            for (kind, weight), (_, severity) in zip(path, classes)
            if kind in MATCH_KINDS
        ]
        if matches:
            kinds, weights = zip(*matches)
            yield Clause(
                start,
                end,
                max(kinds, key=MATCH_KINDS.index),
                final_weight * sum(weights),
            )

    def _class_and_weight(self, word: str) -> tuple[str, float]:
        weight = max(
            (self._slurs.get(entry, 0.0) for entry in entries_for(word)), default=0.0
        )
        return ("slur", weight) if weight else (_WORD_TO_CLASS.get(word, "other"), 1.0)
