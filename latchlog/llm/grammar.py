"""A grammar for scoring abusive clauses, composed of five weighted finite-state transducers.

Each transducer takes the roles of a clause's words as input. An arc has an output role and a
weight, and composition multiplies arc weights. A clause's score sums the arcs that emit a hit, so
the same word scores higher when it targets someone and lower when it is negated or quoted.
"""

from collections.abc import Callable, Hashable, Iterable
from enum import IntEnum
from functools import cache, reduce
from typing import NamedTuple


class Role(IntEnum):
    WORD = 0
    INSULT = 1
    HARM = 2
    INTENT = 3
    TARGET = 4
    NEGATION = 5
    REPORT = 6
    QUOTE = 7
    CONTRAST = 8
    HIT = 9


# Transition function: (state, input role) -> (next state, output role, weight).
Rule = Callable[[Hashable, Role], tuple[Hashable, Role, float]]

TARGETED_FACTOR = 2.0
NO_INTENT_FACTOR = 0.1
NEGATION_FACTOR = 0.15
REPORTED_SPEECH_FACTOR = 0.2


class Transducer(NamedTuple):
    """A deterministic weighted transducer with arcs ``arcs[state][role]`` and initial state 0."""

    arcs: list[list[tuple[int, Role, float]]]

    @classmethod
    def of(cls, rule: Rule, start: Hashable = 0) -> "Transducer":
        """Build the transition table for all states that ``rule`` can reach from ``start``."""
        states, state_ids, arcs = [start], {start: 0}, []
        for state in states:
            arcs.append([])
            for role in Role:
                next_state, output, factor = rule(state, role)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[-1].append((state_ids[next_state], output, factor))
        return cls(arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into ``other``."""

        def composed_rule(
            state: tuple[int, int], role: Role
        ) -> tuple[Hashable, Role, float]:
            first_state, intermediate, first_factor = self.arcs[state[0]][role]
            second_state, output, second_factor = other.arcs[state[1]][intermediate]
            return (first_state, second_state), output, first_factor * second_factor

        return Transducer.of(composed_rule, (0, 0))

    def weigh(self, words: Iterable[tuple[Role, float]]) -> float:
        """Score a clause, scaling each hit by the most recent nonzero word strength."""
        state, last_strength, score = 0, 0.0, 0.0
        for role, strength in words:
            state, output, factor = self.arcs[state][role]
            last_strength = strength or last_strength
            if output is Role.HIT:
                score += factor * last_strength
        return score


def _remaining_scope(left: int, role: Role, trigger: Role, scope_length: int) -> int:
    """Return the number of words left in a trigger's scope. A contrast such as 'but' ends it."""
    if role is trigger:
        return scope_length
    return 0 if role is Role.CONTRAST else max(left - 1, 0)


def _insult_rule(state: int, role: Role) -> tuple[int, Role, float]:
    return state, Role.HIT if role is Role.INSULT else role, 1.0


def _threat_rule(state: tuple[int, bool], role: Role) -> tuple[Hashable, Role, float]:
    """Down-weight a harm verb and its object unless intent is stated ('will kill')."""
    left, after_harm_without_intent = state
    is_harm_without_intent = role is Role.HARM and not left
    is_discounted = is_harm_without_intent or (
        after_harm_without_intent and role is Role.TARGET
    )
    output = Role.HIT if role is Role.HARM else role
    next_state = _remaining_scope(left, role, Role.INTENT, 4), is_harm_without_intent
    return next_state, output, NO_INTENT_FACTOR if is_discounted else 1.0


def _target_rule(state: tuple[int, bool], role: Role) -> tuple[Hashable, Role, float]:
    """Up-weight a hit if a target appears shortly before it ('you idiot') or right after it."""
    left, after_untargeted_hit = state
    next_state = (
        _remaining_scope(left, role, Role.TARGET, 5),
        role is Role.HIT and not left,
    )
    if role is Role.TARGET and after_untargeted_hit:
        return next_state, Role.HIT, TARGETED_FACTOR - 1
    return next_state, role, TARGETED_FACTOR if role is Role.HIT and left else 1.0


def _negation_rule(left: int, role: Role) -> tuple[int, Role, float]:
    factor = NEGATION_FACTOR if role is Role.HIT and left else 1.0
    return _remaining_scope(left, role, Role.NEGATION, 3), role, factor


def _reported_speech_rule(state: str, role: Role) -> tuple[str, Role, float]:
    """Down-weight hits that follow a reporting verb, up to a closing quote or a contrast."""
    next_state = {
        ("own", Role.REPORT): "indirect",
        ("indirect", Role.QUOTE): "quoted",
        ("indirect", Role.CONTRAST): "own",
        ("quoted", Role.QUOTE): "own",
    }.get((state, role), state)
    return (
        next_state,
        role,
        REPORTED_SPEECH_FACTOR if role is Role.HIT and state != "own" else 1.0,
    )


@cache
def abuse_grammar() -> Transducer:
    cascade = (
        Transducer.of(_insult_rule),
        Transducer.of(_threat_rule, (0, False)),
        Transducer.of(_target_rule, (0, False)),
        Transducer.of(_negation_rule),
        Transducer.of(_reported_speech_rule, "own"),
    )
    return reduce(Transducer.compose, cascade)


# Common English, German, French and Spanish words per role. More insults are learned from labels.
SEED_WORDS = {
    Role.INSULT: """
        asshole bastard bitch cretin disgusting dumb fool idiot idiots imbecile jerk loser losers
        moron morons pathetic scum stupid worthless
        abschaum arschloch dummkopf trottel  abruti connard crétin imbécile ordure
        estúpido gilipollas idiota imbécil""",
    Role.HARM: """
        hurt kill murder punch shoot stab strangle
        erschießen töten umbringen  frapper tuer  golpear matar mataré""",
    Role.INTENT: """
        going gonna i'll shall should we'll will  werde werden  allons vais  vamos voy""",
    Role.TARGET: """
        you you're your yourself yourselves  dich dir du euch  toi tu vous  eres tú usted""",
    Role.NEGATION: """
        aren't don't isn't never no nobody not wasn't won't wouldn't
        kein keine nicht nie  jamais pas  nunca""",
    Role.REPORT: """
        called claimed claims quoted reported said says shouted told wrote
        nannte sagte schrieb  déclaré dit écrit  dijo escribió llamó""",
    Role.QUOTE: '" “ ” „ « »',
    Role.CONTRAST: "but however yet  aber sondern  mais  pero sino",
}
