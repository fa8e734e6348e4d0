"""A weighted grammar for detecting abusive clauses, composed of five small transducers.

The input is a clause's sequence of word classes. Each insult or threat is emitted as a *match*, a tuple
of tags that later transducers append to: "you are not an idiot" gives ``("insult", "targeted", "negated")``.
"""

from collections.abc import Iterator, Mapping, Sequence

from earshot.llm.transducers import Arc, Symbol, Transducer

INSULT = "insult"
HARM = "harm"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
SAYING = "saying"
QUOTE, PAUSE, OTHER = "quote", "pause", "other"

# Words per class in English, French, German and Spanish. Training adds corpus-specific insults.
WORDS_BY_CLASS = {
    INSULT: """
        asshole bastard clown cretin disgusting dumb dumbass fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum scumbag stupid trash useless vermin worthless
        abruti connard crétin imbécile ordure salaud
        abschaum arschloch dummkopf trottel versager vollidiot
        cabrón estúpido gilipollas idiota imbécil inútil
    """,
    HARM: """
        beat destroy hurt kill murder punch shoot stab strangle
        frapper tuer
        erschießen töten umbringen verprügeln
        golpear matar matarte
    """,
    INTENT: "going gonna i'll shall should we'll will allons vais werde werden vamos voy",
    TARGET: "u you you're your yours yourself te toi tu vous dich dir du euch eres tú usted ustedes",
    NEGATION: """
        ain't aren't don't isn't never no nobody not wasn't won't wouldn't
        jamais pas kein keine nicht nie jamás nunca
    """,
    SAYING: """
        called claimed claims quoted reported said says shouted told wrote
        disait dit écrit nannte sagte schrieb dijo escribió llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", : but aber mais pero",
}
CLASS_BY_WORD = {
    word: word_class
    for word_class, words in WORDS_BY_CLASS.items()
    for word in words.split()
}

# Default multiplier that each tag applies to a match's weight, used until weights are fitted from labels.
TAG_WEIGHTS = {"threat": 0.95, "untargeted": 0.3, "negated": 0.05, "reported": 0.2}
# Scope of each cue, in words.
INTENT_REACH = 3
NEGATION_REACH = 4
TARGET_REACH = 5
LATE_TARGET_REACH = 2

TagWeights = Mapping[str, float]


def is_match(symbol: Symbol) -> bool:
    """Return whether a symbol is a match rather than a word class."""
    return isinstance(symbol, tuple)


def build_grammar(weights: TagWeights) -> Transducer:
    """Compose the insult, threat, target, negation and reported-speech transducers."""
    grammar = _insults([*WORDS_BY_CLASS, OTHER])
    for build_stage in (
        _build_threat_transducer,
        _build_target_transducer,
        _build_negation_transducer,
        _build_reported_speech_transducer,
    ):
        grammar = grammar.compose(build_stage(grammar.outputs(), weights))
    return grammar


def _insults(alphabet: Sequence[Symbol]) -> Transducer:
    """Build a transducer that emits a match for every insult word."""

    def transition(state: int, symbol: Symbol) -> Iterator[Arc]:
        yield ("insult",) if symbol == INSULT else symbol, 1.0, state

    return Transducer.unfold(alphabet, 0, transition)


def _build_threat_transducer(
    alphabet: Sequence[Symbol], weights: TagWeights
) -> Transducer:
    """Match a harm word that closely follows an intent word: "will hurt", but not "my feet hurt"."""

    def transition(remaining_scope: int, symbol: Symbol) -> Iterator[Arc]:
        if symbol == HARM and remaining_scope:
            yield ("threat",), weights["threat"], remaining_scope - 1
        else:
            yield symbol, 1.0, {INTENT: INTENT_REACH, PAUSE: 0}.get(
                symbol, max(remaining_scope - 1, 0)
            )

    return Transducer.unfold(alphabet, 0, transition)


def _build_target_transducer(
    alphabet: Sequence[Symbol], weights: TagWeights
) -> Transducer:
    """Tag a match as targeted if a target word occurs shortly before or just after it.

    The second case is nondeterministic: the path is rejected unless a target follows within ``deadline`` words.
    """

    def transition(state: tuple[int, int], symbol: Symbol) -> Iterator[Arc]:
        remaining_scope, deadline = state
        next_state = max(remaining_scope - 1, 0), max(deadline - 1, 0)
        if symbol == TARGET:
            yield symbol, 1.0, (TARGET_REACH, 0)
        elif deadline == 1:
            return
        elif not is_match(symbol):
            yield symbol, 1.0, next_state
        elif remaining_scope:
            yield (*symbol, "targeted"), 1.0, next_state
        else:
            yield (*symbol, "targeted"), 1.0, (0, next_state[1] or LATE_TARGET_REACH)
            yield (*symbol, "untargeted"), weights["untargeted"], next_state

    return Transducer.unfold(alphabet, (0, 0), transition, lambda state: state[1] == 0)


def _build_negation_transducer(
    alphabet: Sequence[Symbol], weights: TagWeights
) -> Transducer:
    """Tag a match as negated if it closely follows a negation, with no comma or "but" in between."""

    def transition(remaining_scope: int, symbol: Symbol) -> Iterator[Arc]:
        if is_match(symbol) and remaining_scope:
            yield (*symbol, "negated"), weights["negated"], remaining_scope - 1
        else:
            yield symbol, 1.0, {NEGATION: NEGATION_REACH, PAUSE: 0}.get(
                symbol, max(remaining_scope - 1, 0)
            )

    return Transducer.unfold(alphabet, 0, transition)


def _build_reported_speech_transducer(
    alphabet: Sequence[Symbol], weights: TagWeights
) -> Transducer:
    """Tag a match as reported if it is inside quotes or follows a reporting verb in the same clause."""

    def transition(state: tuple[bool, bool], symbol: Symbol) -> Iterator[Arc]:
        after_reporting_verb, in_quotes = state
        if is_match(symbol) and (after_reporting_verb or in_quotes):
            yield (*symbol, "reported"), weights["reported"], state
        else:
            yield symbol, 1.0, (
                after_reporting_verb or symbol == SAYING,
                in_quotes != (symbol == QUOTE),
            )

    return Transducer.unfold(alphabet, (False, False), transition)
