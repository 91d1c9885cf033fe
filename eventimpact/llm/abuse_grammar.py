"""A weighted grammar for scoring abusive clauses, composed of five finite-state transducers over word classes.

The first two emit ``ABUSE`` when they match a threat or an insult. The other three adjust its weight for context:
higher if it targets someone, lower if it is negated or appears in reported speech.
"""

import re
from collections.abc import Mapping
from functools import reduce

from eventimpact.llm.transducers import Arc, Transducer

INSULT = "insult"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
STRESS = "stress"
NEGATION = "negation"
REPORT = "report"
QUOTE = "quote"
PAUSE = "pause"
OTHER = "other"
ABUSE = "abuse"

CLAUSE_DELIMITER = r"[.!?;\n]+"
TOKEN = re.compile(r"""\w+(?:'\w+)?|[,"“”«»]""")

# A lexicon term is either a whole word followed by this delimiter, or a stem (a word prefix).
WORD_DELIMITER = " "
STEM_LENGTHS = range(3, 9)

# Vocabulary for each class: English words plus the most common German, French and Spanish cues.
_WORDS_BY_CLASS = {
    INSULT: "asshole bastard bastards bitch cretin dumbass idiot idiots imbecile moron morons scum scumbag stupid",
    VIOLENCE: "behead hurt kill lynch murder punch rape shoot slaughter stab strangle torture",
    INTENT: "going gonna i'll shall should want we'll will",
    TARGET: "her him she's he's them they're you you're your yourself yourselves dich euch toi vous eres usted",
    STRESS: "absolute bloody complete damn fucking such total utter",
    NEGATION: "ain't aren't don't isn't never nobody not wasn't won't wouldn't kein keine nicht jamais pas no nunca",
    REPORT: "alleged called claimed quoted reported said says shouted told wrote yelled sagte disait dijo",
    QUOTE: '" “ ” « »',
    PAUSE: ", but however yet aber mais pero",
}
_CLASS_BY_WORD = {
    word: word_class
    for word_class, words in _WORDS_BY_CLASS.items()
    for word in words.split()
}


def _threat_transition(state: tuple[bool, int], symbol: str) -> Arc:
    """Match a violent verb followed by a target within two words, with a higher weight after an intent cue."""
    has_intent, reach = state
    if symbol == TARGET and reach:
        return (False, 0), ABUSE, 4.0 if has_intent else 2.0
    if symbol == PAUSE:
        return (False, 0), symbol, 1.0
    return (
        (
            has_intent or symbol == INTENT,
            2 if symbol == VIOLENCE else max(reach - 1, 0),
        ),
        symbol,
        1.0,
    )


def _insult_transition(stressed: bool, symbol: str) -> Arc:
    """Match an insult, with a higher weight directly after an intensifier or another insult."""
    if symbol == INSULT:
        return True, ABUSE, 1.5 if stressed else 1.0
    return symbol == STRESS, symbol, 1.0


def _target_transition(reach: int, symbol: str) -> Arc:
    """Upweight abuse within four words after a target (the person addressed or mentioned)."""
    return (
        4 if symbol == TARGET else max(reach - 1, 0),
        symbol,
        2.0 if symbol == ABUSE and reach else 1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Downweight abuse after a negation, at most one ordinary word apart. A pause or second negation cancels this."""
    if symbol in (NEGATION, PAUSE):
        return 2 if symbol == NEGATION and not reach else 0, symbol, 1.0
    return (
        max(reach - (symbol in (OTHER, TARGET)), 0),
        symbol,
        0.1 if symbol == ABUSE and reach else 1.0,
    )


def _reported_speech_transition(state: tuple[bool, bool], symbol: str) -> Arc:
    """Downweight abuse inside quotation marks, or between a reporting verb and the next pause."""
    quoted, reported = state
    next_state = (
        quoted != (symbol == QUOTE),
        symbol == REPORT or (reported and symbol != PAUSE),
    )
    return next_state, symbol, 0.15 if symbol == ABUSE and (quoted or reported) else 1.0


class AbuseGrammar:
    """Score clauses using the composed transducers and a weighted lexicon that extends the built-in insults."""

    def __init__(self, lexicon: Mapping[str, float]):
        start_states = {
            _threat_transition: (False, 0),
            _insult_transition: False,
            _target_transition: 0,
            _negation_transition: 0,
            _reported_speech_transition: (False, False),
        }
        cascade = (
            Transducer.from_rule([*_WORDS_BY_CLASS, OTHER, ABUSE], start, rule)
            for rule, start in start_states.items()
        )
        self._machine = reduce(Transducer.then, cascade)
        self._lexicon = dict(lexicon)
        self._beginnings = tuple(term.removesuffix(WORD_DELIMITER) for term in lexicon)

    def trigger_pattern(self) -> str:
        """Return an RE2 prefilter pattern. Lowercase text that does not match it always scores zero."""
        triggers = [
            *self._beginnings,
            *_WORDS_BY_CLASS[INSULT].split(),
            *_WORDS_BY_CLASS[VIOLENCE].split(),
        ]
        return f"(?:^|[^a-z])(?:{'|'.join(map(re.escape, triggers))})"

    def weigh(self, clause: str) -> float:
        """Return the total abuse weight of a lowercase clause."""
        tags = [self._tag(token) for token in TOKEN.findall(clause)]
        arcs = self._machine.run(word_class for word_class, _ in tags)
        return sum(
            tag_weight * weight
            for (_, tag_weight), (output, weight) in zip(tags, arcs)
            if output == ABUSE
        )

    def _tag(self, word: str) -> tuple[str, float]:
        if word not in _CLASS_BY_WORD and word.startswith(self._beginnings):
            for term in (
                word + WORD_DELIMITER,
                *(word[:length] for length in reversed(STEM_LENGTHS)),
            ):
                if term in self._lexicon:
                    return INSULT, self._lexicon[term]
        return _CLASS_BY_WORD.get(word, OTHER), 1.0
