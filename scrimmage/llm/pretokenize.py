"""Regex-free pre-tokenisation: split texts into the pieces within which byte-level BPE applies merges.

The standard split pattern matches English contractions; runs of letters, numbers or other symbols, with an optional
leading space; and runs of whitespace, excluding the last character if more text follows. With two characters of
lookahead encoded in each character's class, a small finite-state machine produces the same pieces.

Each character then defines a state transition function. Function composition is associative, so the states at all
positions are computed with a vectorised prefix scan (recursive doubling) instead of a loop over characters.
"""

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scrimmage.llm.tasks import to_binary_array

# Contraction suffixes that may follow an apostrophe, and the code points with Unicode's White_Space property.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
WHITESPACE_CODE_POINTS = np.r_[
    0x09:0x0E,
    0x20,
    0x85,
    0xA0,
    0x1680,
    0x2000:0x200B,
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


class CharClass(IntEnum):
    OTHER = 0
    LETTER = 1
    NUMBER = 2
    SPACE = 3
    BLANK_BEFORE_TEXT = 4
    SPACE_BEFORE_TEXT = 5
    APOSTROPHE_BEFORE_ONE = 6
    APOSTROPHE_BEFORE_TWO = 7
    LETTER_OF_CONTRACTION = 8


class State(IntEnum):
    CLOSED = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    SPACES = 4
    AFTER_BLANK = 5
    ONE_TO_GO = 6
    TWO_TO_GO = 7


def next_transition(state: State, char_class: CharClass) -> tuple[State, bool]:
    """Return the state after a character, and whether that character starts a new piece."""
    extends_symbol_run = state in (State.OTHERS, State.AFTER_BLANK)
    match char_class:
        case CharClass.LETTER_OF_CONTRACTION if state is State.TWO_TO_GO:
            return State.ONE_TO_GO, False
        case CharClass.LETTER_OF_CONTRACTION if state is State.ONE_TO_GO:
            return State.CLOSED, False
        case CharClass.LETTER | CharClass.LETTER_OF_CONTRACTION:
            return State.LETTERS, state not in (State.LETTERS, State.AFTER_BLANK)
        case CharClass.NUMBER:
            return State.NUMBERS, state not in (State.NUMBERS, State.AFTER_BLANK)
        case CharClass.SPACE:
            return State.SPACES, state is not State.SPACES
        case CharClass.BLANK_BEFORE_TEXT:
            return State.AFTER_BLANK, True
        case CharClass.SPACE_BEFORE_TEXT:
            return State.CLOSED, True
        case CharClass.APOSTROPHE_BEFORE_ONE if not extends_symbol_run:
            return State.ONE_TO_GO, True
        case CharClass.APOSTROPHE_BEFORE_TWO if not extends_symbol_run:
            return State.TWO_TO_GO, True
        case _:
            return State.OTHERS, not extends_symbol_run


_BEGINS_PIECE = np.array(
    [
        next_transition(state, char_class)[1]
        for state in State
        for char_class in CharClass
    ]
)


def piece_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets that delimit the pieces of concatenated UTF-8 texts. No piece spans two texts."""
    character_offsets = _character_offsets(data)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[np.searchsorted(character_offsets, text_offsets)] = True
    char_classes = _classify_characters(code_points, is_text_start)

    text_starts = np.flatnonzero(is_text_start[:-1])
    prev_states = np.roll(_scan_states(char_classes, text_starts), 1)
    prev_states[text_starts] = State.CLOSED
    is_piece_start = _BEGINS_PIECE.take(prev_states * len(CharClass) + char_classes)
    return character_offsets.take(np.flatnonzero(np.append(is_piece_start, True)))


def _character_offsets(data: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _classify_characters(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    char_classes = _build_char_class_table().take(code_points)
    is_space = char_classes == CharClass.SPACE.value
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    char_classes[last_spaces] = np.where(
        code_points.take(last_spaces) == ord(" "),
        CharClass.BLANK_BEFORE_TEXT,
        CharClass.SPACE_BEFORE_TEXT,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        char_classes[matches] = (
            CharClass.APOSTROPHE_BEFORE_ONE
            if len(suffix) == 1
            else CharClass.APOSTROPHE_BEFORE_TWO
        )
        char_classes[matches + 1] = char_classes[matches + len(suffix)] = (
            CharClass.LETTER_OF_CONTRACTION
        )
    return char_classes


def _scan_states(char_classes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Compute the state after each character with a prefix scan.

    A position is finished once its composed function is constant, since earlier characters cannot affect it.
    """
    class_to_function, composition_table = _build_transition_tables()
    function_ids = class_to_function.take(char_classes)
    function_ids[text_starts] = composition_table[
        State.CLOSED, function_ids[text_starts]
    ]
    pending = np.flatnonzero(function_ids >= len(State))
    stride = 1
    while pending.size:
        function_ids[pending] = composition_table[
            function_ids[pending - stride], function_ids[pending]
        ]
        pending = pending[function_ids[pending] >= len(State)]
        stride = 2 * stride
    return function_ids


@cache
def _build_transition_tables() -> tuple[np.ndarray, np.ndarray]:
    """Assign an id to every transition function that a sequence of character classes can produce.

    A constant function's id is the state it returns. Returns the function id of each character class, and
    the composition table, where ``[f, g]`` is the id of applying ``f`` and then ``g``.
    """

    def compose(
        first: tuple[State, ...], second: tuple[State, ...]
    ) -> tuple[State, ...]:
        return tuple(second[state] for state in first)

    class_functions = [
        tuple(next_transition(state, char_class)[0] for state in State)
        for char_class in CharClass
    ]
    functions = list(
        dict.fromkeys([(state,) * len(State) for state in State] + class_functions)
    )
    for function in functions:
        functions.extend(
            {
                compose(function, next_function) for next_function in class_functions
            }.difference(functions)
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    composition_table = [
        [function_ids[compose(first, second)] for second in functions]
        for first in functions
    ]
    return np.array(
        [function_ids[function] for function in class_functions], np.uint8
    ), np.array(composition_table, np.uint8)


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class.

    Letters and numbers come from Arrow's Unicode tables, which are as recent as those of the tokenizer libraries.
    """
    code_points = np.r_[:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, _character_offsets(data)).cast(pa.large_string())
    char_classes = np.full(0x110000, CharClass.OTHER, np.uint8)
    char_classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = (
        CharClass.LETTER
    )
    char_classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = (
        CharClass.NUMBER
    )
    char_classes[WHITESPACE_CODE_POINTS] = CharClass.SPACE
    return char_classes
