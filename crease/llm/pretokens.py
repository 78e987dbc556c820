"""Cut texts into the pieces that byte-level BPE encodes one by one.

The pieces are those of this widespread pattern, without running a regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each character becomes a symbol (its class, and for white space and
apostrophes what follows), each symbol a transition function of a small
automaton. Functions compose associatively, so a prefix scan over blocks gives
the state before every character, and with it the piece boundaries.
"""

from __future__ import annotations

import numpy as np

LETTER, NUMBER, OTHER, SPACE_INSIDE, BLANK_LAST, SPACE_LAST, SHORT_SUFFIX, LONG_SUFFIX, END = range(9)
# States: what the piece under way is made of. CLOSED: the next character starts a piece.
# BLANK: one blank that joins the word after it. LEFT_1, LEFT_2: letters of a suffix like 're to come.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, BLANK, LEFT_1, LEFT_2 = range(8)
N_STATES = 8


def codepoint_classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or SPACE_INSIDE for every code point.

    Asked of the tokenizer library, whose Unicode version may differ from Python's.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single_bytes = {bytes([i]): i for i in range(256)}
    classes = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE_INSIDE)):
        found = tiktoken.Encoding("classes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        members = bytes(found.encode_ordinary(every)).decode()
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = kind
    return classes


def _next_state(state: int, symbol: int) -> int:
    if symbol == END or state == LEFT_1:
        return CLOSED
    if state == LEFT_2:
        return LEFT_1
    if symbol in (SHORT_SUFFIX, LONG_SUFFIX):
        if state in (OTHERS, BLANK):
            return OTHERS
        return LEFT_1 if symbol == SHORT_SUFFIX else LEFT_2
    return {
        LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS,
        SPACE_INSIDE: SPACES, BLANK_LAST: BLANK, SPACE_LAST: CLOSED,
    }[symbol]


def _starts_piece(state: int, symbol: int) -> bool:
    if symbol == END or state == CLOSED:
        return True
    goes_on = {
        LETTERS: (LETTER,), NUMBERS: (NUMBER,), SPACES: (SPACE_INSIDE,),
        OTHERS: (OTHER, SHORT_SUFFIX, LONG_SUFFIX),
    }
    return state in goes_on and symbol not in goes_on[state]


def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The closure of the symbols' transition functions under composition.

    Returns the functions (row: function, column: state; the first nine belong
    to the symbols), the table of compositions, and where pieces start.
    """
    functions = [tuple(_next_state(s, symbol) for s in range(N_STATES)) for symbol in range(9)]
    numbers: dict[tuple, int] = {}
    for i, f in enumerate(functions):
        numbers.setdefault(f, i)
    for f in functions:  # grows while it is read
        for g in functions[:9]:
            then = tuple(g[s] for s in f)
            if then not in numbers:
                numbers[then] = len(functions)
                functions.append(then)
    composed = np.array([[numbers[tuple(g[s] for s in f)] for g in functions] for f in functions], np.int16)
    starts = np.array([[_starts_piece(s, symbol) for symbol in range(9)] for s in range(N_STATES)])
    return np.array(functions, np.uint8), composed, starts


FUNCTIONS, COMPOSED, STARTS_PIECE = _automaton()


def states_before(symbols: np.ndarray, block: int = 64) -> np.ndarray:
    """The automaton's state before each symbol, beginning CLOSED.

    Blocks are scanned side by side, their totals by the same scan, and each
    block's functions are then applied to the state it starts in.
    """
    def entry_states(maps: np.ndarray) -> np.ndarray:
        n = len(maps)
        if n <= block:
            states, state = np.empty(n, np.uint8), CLOSED
            for i, f in enumerate(maps):
                states[i], state = state, FUNCTIONS[f, state]
            return states
        rows = -(-n // block)
        padded = np.zeros(rows * block, np.int16)
        padded[:n] = maps
        scan = np.ascontiguousarray(padded.reshape(rows, block).T)
        for i in range(1, block):
            scan[i] = COMPOSED[scan[i - 1], scan[i]]
        first = entry_states(scan[-1])
        states = np.empty((block, rows), np.uint8)
        states[0] = first
        states[1:] = FUNCTIONS[scan[:-1], first]
        return states.T.reshape(-1)[:n]

    return entry_states(symbols)


def _symbols(points: np.ndarray, ends: np.ndarray, classes: np.ndarray) -> np.ndarray:
    symbols = classes[points]
    symbols[ends] = END
    space = symbols == SPACE_INSIDE
    last = np.zeros(len(points), bool)
    last[:-1] = space[:-1] & (symbols[1:] <= OTHER)
    symbols[last] = SPACE_LAST
    symbols[last & (points == ord(" "))] = BLANK_LAST
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[symbols[quotes] != END]
    padded = np.append(points, [0, 0])
    one, two = padded[quotes + 1], padded[quotes + 2]
    symbols[quotes[np.isin(one, [ord(c) for c in "stmd"]) & (symbols[np.minimum(quotes + 1, len(points) - 1)] != END)]] = SHORT_SUFFIX
    long = np.zeros(len(quotes), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    symbols[quotes[long]] = LONG_SUFFIX
    return symbols


def pieces(texts: list[str], classes: np.ndarray) -> tuple[list[str], np.ndarray]:
    """The pieces of all texts in order, and how many each text has."""
    # A line feed after each text marks its end; its symbol is set by position.
    joined = "\n".join(texts) + "\n"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    symbols = _symbols(points, ends, classes)
    starts = np.flatnonzero(STARTS_PIECE[states_before(symbols), symbols])
    at_end = np.searchsorted(starts, ends)
    counts = np.diff(at_end, prepend=-1) - 1
    stops = np.append(starts[1:], len(joined))
    inside = np.ones(len(starts), bool)
    inside[at_end] = False
    return [joined[a:b] for a, b in zip(starts[inside].tolist(), stops[inside].tolist())], counts
